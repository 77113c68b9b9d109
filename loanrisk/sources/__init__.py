"""Readers and writers: input tables, raw CSV files, stored tables, exports and databases."""
