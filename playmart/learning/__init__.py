"""Spark MLlib models trained on the event log."""
