"""Playmart: load, check and analyse listening-event data on Spark."""

__version__ = "0.1.0"
