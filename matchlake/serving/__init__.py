"""Publish gold tables to downstream consumers: CSV, a relational database and lookup layouts."""
