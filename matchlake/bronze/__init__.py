"""Bronze layer: append-only storage for raw, unmodified API responses."""
