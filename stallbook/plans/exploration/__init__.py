"""Exploratory data analysis of the raw feeds, without deduplication or string truncation."""
