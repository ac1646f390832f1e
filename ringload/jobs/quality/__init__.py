"""Jobs that validate and repair datasets before loading, to avoid rejected writes."""
