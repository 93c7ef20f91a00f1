"""Sources and sinks: Parquet tables, file-based logs and broker topics."""
