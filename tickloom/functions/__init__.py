"""Column expressions for UTC time, strict JSON parsing, symbol normalization and indicators."""
