"""Cartlake: a marketplace order data warehouse and analytics reports, built with PySpark."""

__version__ = "0.1.0"
