"""Iterative and ML hospital models: entity resolution, adjusted scores, peer groups, forecasts."""
