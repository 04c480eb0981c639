"""Marketplace seller analytics on Spark: builds a star schema, reports and dashboard data from source feeds."""
