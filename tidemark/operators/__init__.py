"""Reusable DataFrame steps of the pipelines."""
