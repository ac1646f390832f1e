"""Streaming jobs that incrementally process an input directory.

Each call processes the files that have arrived since the last call with the same ``out_dir`` and returns
the current state of the table. The result is independent of arrival order, batch sizes and restarts.
"""
