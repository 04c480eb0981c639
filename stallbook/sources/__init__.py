"""Data sources and sinks: feeds, deliveries, staging files and the warehouse."""
