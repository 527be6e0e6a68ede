"""Readers for the raw inputs: Parquet tables, spreadsheet exports and the message feed."""
