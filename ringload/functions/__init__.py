"""Column expressions for key serialization, partition tokens, timestamps, JSON and model signatures."""
