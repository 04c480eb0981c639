"""Shipping routes, delivery times and their effect on review scores."""
