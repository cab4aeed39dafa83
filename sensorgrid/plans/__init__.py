"""Batch jobs. Each takes a SparkSession and the raw tables, and returns a DataFrame."""
