"""Jobs that populate the serving tables."""
