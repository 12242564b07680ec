"""Batch jobs that write tables and files. Each job is safe to interrupt and rerun."""
