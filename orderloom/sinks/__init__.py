"""Output sinks: text folders, Parquet tables and incremental tables written in batches."""
