"""End-to-end batch jobs that load source files into tables."""
