"""Log-based service monitoring on Apache Spark."""
