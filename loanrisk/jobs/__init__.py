"""Batch jobs. Each takes DataFrames, writes its outputs to a folder and returns its main result."""
