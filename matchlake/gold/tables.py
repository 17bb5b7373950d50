"""Schemas, inputs and serving database constraints for the three gold tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructType

from matchlake.operators.schemas import struct_of
from matchlake.silver.matches import MATCHES
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.players import LEAGUE_ENTRIES
from matchlake.silver.table import SilverTable
from matchlake.silver.timelines import FRAMES, PARTICIPANT_FRAMES

# Stats compared between lane opponents, at the end of the game and per timeline frame.
END_STATS = (
    "kills",
    "deaths",
    "assists",
    "gold_earned",
    "total_damage_dealt_to_champions",
    "total_minions_killed",
    "vision_score",
)
FRAME_STATS = (
    "total_gold",
    "xp",
    "level",
    "minions_killed",
    "jungle_minions_killed",
    "current_gold",
)


def add_side_suffixes(stats: Sequence[str]) -> list[str]:
    return [f"{stat}_{side}" for stat in stats for side in "ab"]


@dataclass(frozen=True)
class GoldTable:
    name: str
    schema: StructType
    inputs: tuple[SilverTable, ...]
    primary_key: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


_MATCHUP_TYPES = {
    "champion_a_id": LongType(),
    "champion_a_name": StringType(),
    "champion_b_id": LongType(),
    "champion_b_name": StringType(),
    "lane": StringType(),
}
MATCHUP_KEYS = tuple(_MATCHUP_TYPES)

DETAIL = GoldTable(
    name="matchup_detail",
    schema=struct_of(
        match_id=StringType(),
        **_MATCHUP_TYPES,
        win_a=BooleanType(),
        **dict.fromkeys(add_side_suffixes(END_STATS), LongType()),
    ),
    inputs=(PARTICIPANTS,),
    primary_key=("match_id", "lane"),
    required=("match_id", *MATCHUP_KEYS),
)

INTERVALS = GoldTable(
    name="matchup_intervals",
    schema=struct_of(
        match_id=StringType(),
        **_MATCHUP_TYPES,
        interval_min=LongType(),
        **dict.fromkeys(add_side_suffixes(FRAME_STATS), LongType()),
    ),
    inputs=(PARTICIPANTS, FRAMES, PARTICIPANT_FRAMES),
    primary_key=("match_id", "lane", "interval_min"),
    required=("match_id", *MATCHUP_KEYS, "interval_min"),
)

AGGREGATES = GoldTable(
    name="matchup_aggregates",
    schema=struct_of(
        **_MATCHUP_TYPES,
        interval_min=LongType(),
        patch=StringType(),
        tier=StringType(),
        **{
            f"avg_{stat}": DoubleType()
            for stat in add_side_suffixes(END_STATS + FRAME_STATS)
        },
        win_rate_a=DoubleType(),
        sample_size=LongType(),
    ),
    inputs=(*INTERVALS.inputs, MATCHES, LEAGUE_ENTRIES),
    primary_key=(
        "champion_a_id",
        "champion_b_id",
        "lane",
        "interval_min",
        "patch",
        "tier",
    ),
    required=(*MATCHUP_KEYS, "interval_min", "patch", "tier"),
)

GOLD_TABLES = (DETAIL, INTERVALS, AGGREGATES)

# Lookup keys for the two access patterns that consumers use to query the aggregates.
LOOKUPS = {
    "patch_tier": ("patch", "tier"),
    "pair_lane": ("champion_a_id", "champion_b_id", "lane"),
}
