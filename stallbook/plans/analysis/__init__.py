"""Standard warehouse analyses, with runners for reports and user-supplied SQL."""
