"""Outbreak surveillance on Spark: from raw reports, pages and feeds to published metrics and growth models."""

__version__ = "0.1.0"
