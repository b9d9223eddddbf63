"""Column expressions: hex codecs, exact 256-bit arithmetic, SQL functions."""
