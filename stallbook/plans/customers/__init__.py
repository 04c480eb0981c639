"""Customer identity resolution and customer value analytics."""
