"""Preparation of training text: filters, near-duplicate joins, mixing, formatting and encoding."""
