"""Reading tables and delimited text with declared schemas; CSV and Parquet sinks."""
