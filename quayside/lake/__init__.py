"""Jobs that load, clean and maintain the lake and its derived tables."""
