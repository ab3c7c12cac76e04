"""Column helpers: dates and batch keys, JSON fields and text."""
