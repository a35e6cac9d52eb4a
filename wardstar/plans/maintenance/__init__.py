"""Maintenance jobs for the fact table and the summaries derived from it."""
