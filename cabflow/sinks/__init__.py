"""Writers: date- and month-partitioned Parquet layers, serving tables and JDBC."""
