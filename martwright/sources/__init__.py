"""Sources and sinks: Parquet tables, a versioned table store, landed CSV files, JDBC."""
