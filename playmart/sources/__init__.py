"""Readers that parse JSON and CSV source files into typed records."""
