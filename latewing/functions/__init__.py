"""Column expressions: dates, ratios and CSV fields."""
