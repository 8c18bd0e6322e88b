"""Sales export and web access log analytics on Apache Spark."""
