"""Table readers and writers for Parquet directories, CSV files, the catalog and JDBC."""
