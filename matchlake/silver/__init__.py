"""Typed, flattened tables derived from bronze, with one row per key."""
