"""Column expressions for safe casting, dates, exact arithmetic, geospatial data and CSV parsing."""
