"""Per-seller analytics. The data may be skewed, as one seller can account for a large share of all sales."""
