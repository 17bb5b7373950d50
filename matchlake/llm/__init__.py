"""Text preprocessing for LLM training: extraction, filtering, deduplication and packing.

Each operator reads only its documented input columns and returns only its output columns, so
other column names cannot collide. An id identifies one row: see `tables.deduplicate_by_id` for
how null and duplicate ids are handled.
"""
