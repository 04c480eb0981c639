"""Marketplace-wide sales by state, month, category and payment type."""
