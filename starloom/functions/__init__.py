"""Column expressions: dates, money and text."""
