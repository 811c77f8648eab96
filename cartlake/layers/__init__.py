"""The bronze, silver and gold layers, and their data quality audits."""
