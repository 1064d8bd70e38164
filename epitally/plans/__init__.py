"""The jobs and queries of the surveillance service.

Every entry point takes ``(spark, data_dir)``, where ``data_dir`` holds the raw tables, and returns a DataFrame. Jobs
that write output also take ``out_dir``, which defaults to a new directory in the shared scratch area.
"""
