"""Web archives (WARC, ISO 28500): record serialization, a Spark data source, and page archiving."""
