"""Operators that turn a crawl into training data: filtering, deduplication, mixing, packing and search."""
