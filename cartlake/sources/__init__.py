"""Readers and writers for extracts, CSV deliveries, date partitions and versioned tables."""
