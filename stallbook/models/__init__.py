"""Spark ML models trained on sales data: customer segmentation, late deliveries, review scores and repeat purchases."""
