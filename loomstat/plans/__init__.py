"""Reports over a folder of Parquet tables, and file-to-file batch jobs."""
