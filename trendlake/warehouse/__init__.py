"""The curated fact table, the category dimension and the three marts."""
