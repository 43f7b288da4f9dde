"""Column expressions for time, JSON, stock levels, weather, distance and text."""
