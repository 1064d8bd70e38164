-- The streamed archive ends equal to the batch job's.
-- uses: load_report_archive
FROM load_report_archive
