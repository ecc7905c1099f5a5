"""Sources and sinks outside the warehouse: CSV deliveries, Parquet snapshots and JDBC."""
