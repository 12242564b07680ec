"""Built-in reports. Each is a function that takes a SparkSession and a market data directory.

A report passes the directory's datasets to operators, jobs and streams, and returns a DataFrame.
Reports that write data use a new scratch workspace in the cluster's shared directory and read
their results back from it.
"""
