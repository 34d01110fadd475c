"""Column expressions for time arithmetic, record ordering, wire formats and session lists."""
