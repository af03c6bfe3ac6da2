"""Readers for the corpus: typed tables, file snapshots and folder trees."""
