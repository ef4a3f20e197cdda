"""Storage layer: scratch folders, replaceable tables and the catalog."""
