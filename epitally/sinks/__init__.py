"""Writers for published tables, date-partitioned archives and bulk-indexing files."""
