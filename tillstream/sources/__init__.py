"""Sources and sinks: Parquet tables, topics and the minute totals store."""
