"""Rating, classification and clustering models fitted to match data."""
