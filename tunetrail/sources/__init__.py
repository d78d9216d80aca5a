"""Storage I/O: the landing zone, the warehouse, exports and databases."""
