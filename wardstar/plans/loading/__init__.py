"""Ingest landed pages and files into raw tables, and load raw tables into the star schema."""
