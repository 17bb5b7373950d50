"""Helpers for parsing names, numbers, flags and versions from strings."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"

# Matches before each non-leading uppercase letter, so acronyms are split too (CC becomes c_c).
_WORD_START = "(?<!^)(?=[A-Z])"

# SQL templates over the string expression {0}: `to_snake_case` for names found in the data, and
# a cast of digits with an optional sign and padding to BIGINT (null for anything else).
SNAKE_CASE_SQL = f"lower(regexp_replace({{0}}, '{_WORD_START}', '_'))"
TRY_CAST_BIGINT_SQL = "try_cast({0} AS BIGINT)"


def to_snake_case(name: str) -> str:
    """Convert a camelCase field name to a snake_case column name."""
    return re.sub(_WORD_START, "_", name).lower()


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def coalesce_unknown(text: Column) -> Column:
    return F.coalesce(text, F.lit(UNKNOWN))


def extract_patch(game_version: Column) -> Column:
    """The version up to its second dot: '31.10.428.1207' gives '31.10', and '' stays ''."""
    return coalesce_unknown(F.substring_index(game_version, ".", 2))
