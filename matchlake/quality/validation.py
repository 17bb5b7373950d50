"""Validate the stored aggregates against sample sizes recomputed from silver."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.errors import CheckFailed
from matchlake.gold.matchups import end_of_game_aggregates, lane_players
from matchlake.gold.tables import AGGREGATES, MATCHUP_KEYS
from matchlake.operators.compare import reconcile
from matchlake.operators.joins import salted_lookup
from matchlake.plans.build import build_lake
from matchlake.silver.matches import MATCHES
from matchlake.silver.players import LEAGUE_ENTRIES
from matchlake.silver.readers import (
    ParsedSilverReader,
    SilverReader,
    StoredSilverReader,
)
from matchlake.sources.lake import Lake

GROUP_KEYS = (*MATCHUP_KEYS, "patch", "tier")

_SOURCE_TABLES = (
    MATCHES.only("game_version"),
    lane_players("champion_id", "champion_name", "puuid"),
    LEAGUE_ENTRIES.only("tier"),
)

# Intentionally independent of the gold implementation, so a bug there is not reproduced here.
_SAMPLE_SIZES_SQL = """
    WITH ranked_tiers AS (
        SELECT match_id, tier,
               row_number() OVER (PARTITION BY match_id ORDER BY count(*) DESC, tier) AS place
        FROM (SELECT match_id, coalesce(tier, 'UNKNOWN') AS tier FROM {player_tiers})
        GROUP BY match_id, tier
    ),
    patches AS (
        SELECT match_id, array_join(slice(split(game_version, '[.]'), 1, 2), '.') AS patch
        FROM {matches}
    )
    SELECT a.champion_id AS champion_a_id, a.champion_name AS champion_a_name,
           b.champion_id AS champion_b_id, b.champion_name AS champion_b_name,
           a.team_position AS lane, coalesce(p.patch, 'UNKNOWN') AS patch, t.tier,
           count(*) AS silver_size
    FROM {participants} a
    JOIN {participants} b ON b.match_id = a.match_id AND b.team_position = a.team_position
    JOIN ranked_tiers t ON t.match_id = a.match_id AND t.place = 1
    LEFT JOIN patches p ON p.match_id = a.match_id
    WHERE a.team_id = 100 AND b.team_id = 200 AND a.team_position <> ''
    GROUP BY ALL
"""


def silver_sample_sizes(silver: SilverReader) -> DataFrame:
    """Count the lane pairs in each matchup group using only silver tables."""
    matches, participants, ladder = silver.read_all(*_SOURCE_TABLES)
    player_tiers = salted_lookup(participants, ladder, ["puuid"], "match_id")
    return matches.sparkSession.sql(
        _SAMPLE_SIZES_SQL,
        matches=matches,
        participants=participants,
        player_tiers=player_tiers,
    )


def compare_with_silver(aggregates: DataFrame, silver: SilverReader) -> DataFrame:
    """Return both sample sizes and a `status` for every group in silver or gold.

    The gold size is the maximum across a group's minute intervals.
    """
    gold_sizes = aggregates.groupBy(*GROUP_KEYS).agg(
        F.max("sample_size").alias("gold_size")
    )
    return reconcile(
        silver_sample_sizes(silver),
        gold_sizes,
        GROUP_KEYS,
        ("silver_size", "gold_size"),
    )


def validate_lake(lake: Lake) -> int:
    """Reconcile the stored aggregates with stored silver and return the number of groups compared.

    Raises `CheckFailed` if the aggregates are empty or any group does not match.
    """
    lake.silver.require(_SOURCE_TABLES)
    report = compare_with_silver(
        lake.gold.read(AGGREGATES), StoredSilverReader(lake.silver)
    )
    status_counts = dict(report.groupBy("status").count().collect())
    if set(status_counts) <= {"missing"}:
        raise CheckFailed(f"{AGGREGATES.name} has no rows")
    if set(status_counts) != {"ok"}:
        raise CheckFailed(f"{AGGREGATES.name} disagrees with silver: {status_counts}")
    return status_counts["ok"]


def gold_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize silver, build the aggregates from the stored tables, and reconcile each group."""
    lake = Lake.scratch(spark, folder)
    build_lake(lake, [table.name for table in (*AGGREGATES.inputs, AGGREGATES)])
    return compare_with_silver(
        lake.gold.read(AGGREGATES), StoredSilverReader(lake.silver)
    )


def gold_staleness_report(
    spark: SparkSession,
    folder: str,
    built_at: datetime = datetime(2025, 4, 1, tzinfo=UTC),
) -> DataFrame:
    """Report the groups where aggregates built at `built_at` no longer match current silver."""
    lake = Lake.scratch(spark, folder)
    stale_table = lake.gold.table(AGGREGATES)
    stale_table.replace(
        end_of_game_aggregates(
            ParsedSilverReader(lake.bronze, ingested_before=built_at)
        )
    )
    return compare_with_silver(
        stale_table.read(), ParsedSilverReader(lake.bronze)
    ).filter("status <> 'ok'")
