"""Tests for the cartlake library."""
