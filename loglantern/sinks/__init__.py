"""Output sinks: Parquet tables, a relational database and topics."""
