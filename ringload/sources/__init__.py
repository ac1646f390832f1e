"""Sources and sinks: input datasets, sorted runs, their delivery, and keyed tables."""
