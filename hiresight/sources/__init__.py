"""Reading the three job tables, validating them, and storing results."""
