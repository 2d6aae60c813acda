"""Models that are fitted once on a table and can then score any batch or streaming DataFrame."""
