"""SCD Type 2 history of each player's tier and division, with ranked game counts per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.analytics.champions import filter_ranked_matches
from matchlake.bronze.tables import LEAGUE_ENTRIES_RAW
from matchlake.operators.joins import salted_lookup
from matchlake.operators.merge import first_per_key
from matchlake.silver.current_ladder import parse_ladder_observations
from matchlake.silver.matches import MATCHES
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import ParsedSilverReader
from matchlake.sources.lake import Layer
from matchlake.sources.location import materialize

_PERIOD_KEYS = ["puuid", "valid_from"]


def tier_periods(observations: DataFrame) -> DataFrame:
    """Collapse consecutive ladder observations with the same tier and rank into validity periods.

    Each period is valid until the next begins. Observations are deduplicated by player and
    ingestion time first, so duplicates do not add to the window sort.
    """
    columns = ["puuid", "last_seen", "tier", "rank", "league_points"]
    player_window = Window.partitionBy("puuid").orderBy("last_seen")
    tier_rank = F.struct("tier", "rank")
    next_start = F.lead("valid_from").over(
        Window.partitionBy("puuid").orderBy("valid_from")
    )
    return (
        first_per_key(observations, ["puuid", "last_seen"], ["raw_json"], columns)
        .withColumn(
            "has_moved", ~tier_rank.eqNullSafe(F.lag(tier_rank).over(player_window))
        )
        .withColumn("period_no", F.count_if("has_moved").over(player_window))
        .groupBy("puuid", "period_no", "tier", "rank")
        .agg(
            F.min("last_seen").alias("valid_from"),
            F.count("*").alias("sightings"),
            F.max_by("league_points", "last_seen").alias("last_points"),
        )
        .select(
            *_PERIOD_KEYS,
            next_start.alias("valid_to"),
            "tier",
            "rank",
            "sightings",
            "last_points",
        )
    )


def with_game_counts(
    periods: DataFrame, participants: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add `games` and `wins` counts for the games that started within each period."""
    start_micros = "game_start_timestamp * 1000BD"
    bounds = periods.select(*_PERIOD_KEYS, "valid_to")
    game_counts = (
        salted_lookup(
            participants.join(matches, "match_id"),
            bounds,
            ["puuid"],
            "match_id",
            "inner",
        )
        .filter(f"{start_micros} >= unix_micros(valid_from)")
        .filter(f"valid_to IS NULL OR {start_micros} < unix_micros(valid_to)")
        .groupBy(*_PERIOD_KEYS)
        .agg(F.count("*").alias("games"), F.count_if("win").alias("wins"))
    )
    return periods.join(game_counts, _PERIOD_KEYS, "left").fillna(0, ["games", "wins"])


def ladder_tier_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build each player's tier history from all ladder observations, with ranked games and wins."""
    bronze = Layer.open(spark, folder)
    participants, matches = ParsedSilverReader(bronze).read_all(
        PARTICIPANTS.only("puuid", "win"),
        MATCHES.only("queue_id", "game_start_timestamp"),
    )
    periods, _ = materialize(
        tier_periods(parse_ladder_observations(bronze.read(LEAGUE_ENTRIES_RAW)))
    )
    return with_game_counts(periods, participants, filter_ranked_matches(matches))
