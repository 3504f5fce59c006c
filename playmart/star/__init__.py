"""The star schema: matching plays to songs, and building the fact and dimension tables."""
