"""Data sources and sinks: the raw download, the Parquet database and JDBC."""
