"""Monthly sales loads from the source through staging into production."""
