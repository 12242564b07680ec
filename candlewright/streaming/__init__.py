"""Structured Streaming jobs. Each one can stop at any point and resume from its checkpoint."""
