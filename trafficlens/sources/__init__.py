"""Sources and sinks: CSV log readers, the CSV log appender, partitioned Parquet, the synthetic log."""
