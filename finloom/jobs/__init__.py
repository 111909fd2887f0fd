"""Batch jobs that read from DataFrames or a landing zone and write tables."""
