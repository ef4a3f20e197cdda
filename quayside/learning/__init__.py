"""Models built from the lake and the feeds. Each is a table, trained and applied by Spark jobs."""
