"""Reusable DataFrame transformations and the statistics used to fit them."""
