"""Dashboard datasets for predefined sheets and user-defined views."""
