"""Transformations that build the star schema from the feeds; ``plans.load`` writes the results."""
