"""Data sources and sinks: datasets, tape files, topics and stored tables."""
