"""Incrementally update keyed tables from file streams, with exactly-once results across restarts."""
