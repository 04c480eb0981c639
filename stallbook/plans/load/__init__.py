"""Warehouse load jobs: full refreshes, staging files and incremental loads."""
