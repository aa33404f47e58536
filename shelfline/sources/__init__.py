"""I/O for Parquet tables and logs, scratch space, Kafka and JDBC."""
