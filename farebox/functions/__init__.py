"""Column expressions: clock times, calendar features, text, Web Mercator, statistics."""
