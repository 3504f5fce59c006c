"""Analytics on song popularity and listener behaviour."""
