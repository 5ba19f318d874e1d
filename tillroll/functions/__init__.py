"""Column expressions for money, calendar periods, text and nulls."""
