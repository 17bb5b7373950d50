"""Helpers for array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deduplicate_by_field(structs: Column, field: str) -> Column:
    """Deduplicate an array of structs by a non-null `field`, keeping the first occurrence."""

    def deduplicate(items: Column) -> Column:
        values = items[field]
        deduplicated = F.filter(
            items, lambda item, index: F.array_position(values, item[field]) > index
        )
        return F.when(
            F.size(F.array_distinct(values)) < F.size(items), deduplicated
        ).otherwise(items)

    # Wrap `structs` in a single-element array so it is evaluated once instead of at every use.
    return F.transform(F.array(structs), deduplicate)[0]
