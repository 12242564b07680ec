"""Column expressions for exchange time, exact monetary arithmetic and strict CSV/JSON parsing."""
