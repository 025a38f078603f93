"""Data sources and sinks: data directories, CSV files, the warehouse and JDBC."""
