"""Jobs that train ALS models, track their configurations, and export their results."""
