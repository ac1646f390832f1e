"""Jobs that plan an export: size estimation, key selection and data placement."""
