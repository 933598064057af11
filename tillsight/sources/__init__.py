"""Input tables, raw receipt files and the basket CSV export and import."""
