"""Column expressions: money, UTC time, business keys and row versions."""
