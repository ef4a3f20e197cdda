"""Generic DataFrame transformations with no product-specific logic."""
