"""Incremental and streaming variants of the cleaning and the revenue aggregates."""
