"""Structured Streaming jobs: the filtered live feed and the count-window topic model."""
