"""Validation and ingestion of CSV deliveries."""
