"""Reusable DataFrame transformations for fraud analysis."""
