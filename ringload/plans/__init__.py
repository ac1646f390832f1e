"""Export planning: table specs, their statements, exports and export pipelines."""
