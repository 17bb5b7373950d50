"""Kill event analytics: player context, map heatmaps and team fight detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.numbers import floor_div, game_phase
from matchlake.operators.joins import as_of_join
from matchlake.silver.matches import MATCHES
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import open_silver
from matchlake.silver.timelines import (
    ASSIST_IDS,
    EVENTS,
    FRAMES,
    KILLER_ID,
    POSITION_X,
    POSITION_Y,
    VICTIM_ID,
    events_of_types,
    timestamped_participant_frames,
)

KILLS = events_of_types("CHAMPION_KILL")
FIGHT_GAP_MS = 15_000
FIGHT_MIN_KILLS = 3
CELL_SIZE = 1000


def filter_kill_events(events: DataFrame) -> DataFrame:
    return events.filter("type = 'CHAMPION_KILL'")


def kill_context(events: DataFrame, frames: DataFrame) -> DataFrame:
    """Enrich each kill with both players' gold and level from their last frame at or before it."""
    kill_cols = [*EVENTS.keys, "timestamp", "killer_id", "victim_id"]
    kill_roles = filter_kill_events(events).selectExpr(
        *kill_cols,
        "stack(2, 'killer', killer_id, 'victim', victim_id) AS (role, participant_id)",
    )
    stat_cols = {"gold": "total_gold", "level": "level"}
    enriched = as_of_join(
        kill_roles,
        frames,
        PARTICIPANTS.keys,
        "timestamp",
        list(stat_cols.values()),
        "frame_index",
    )
    return enriched.groupBy(*kill_cols).agg(
        *(
            F.expr(f"max(IF(role = '{role}', {stat}, NULL)) AS {role}_{suffix}")
            for role in ("killer", "victim")
            for suffix, stat in stat_cols.items()
        )
    )


def detect_fights(
    events: DataFrame, gap_ms: int = FIGHT_GAP_MS, min_kills: int = FIGHT_MIN_KILLS
) -> DataFrame:
    """Sessionize kills into fights with at least `min_kills` kills and gaps of at most `gap_ms`."""
    match_window = Window.partitionBy("match_id").orderBy("timestamp")
    exceeds_gap = F.col("timestamp") - F.lag("timestamp").over(match_window) > gap_ms
    ids_sql = "concat(array(killer_id, victim_id), coalesce(assist_ids, array()))"
    player_ids = F.expr(
        f"array_distinct(flatten(collect_list(filter({ids_sql}, id -> id > 0))))"
    )
    fight_no = F.row_number().over(Window.partitionBy("match_id").orderBy("start_ms"))
    return (
        filter_kill_events(events)
        .dropna(subset="timestamp")
        .withColumn("follows_pause", exceeds_gap)
        .withColumn("pauses_so_far", F.count_if("follows_pause").over(match_window))
        .groupBy("match_id", "pauses_so_far")
        .agg(
            F.min("timestamp").alias("start_ms"),
            F.max("timestamp").alias("end_ms"),
            F.count("*").alias("kills"),
            F.size(player_ids).cast("bigint").alias("players"),
        )
        .filter(F.col("kills") >= min_kills)
        .select(
            "match_id",
            fight_no.alias("fight_no"),
            "start_ms",
            "end_ms",
            "kills",
            "players",
        )
    )


def kills_per_cell(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Count kills, unassisted kills and matches per map, ten-minute phase and grid cell."""
    return (
        filter_kill_events(events)
        .dropna(subset=["timestamp", "position_x", "position_y"])
        .join(matches.dropna(subset="map_id"), "match_id")
        .groupBy(
            "map_id",
            game_phase(F.col("timestamp"), 10).alias("minute_from"),
            floor_div(F.col("position_x"), CELL_SIZE).alias("cell_x"),
            floor_div(F.col("position_y"), CELL_SIZE).alias("cell_y"),
        )
        .agg(
            F.count("*").alias("kills"),
            F.expr(
                "count_if(assist_ids IS NULL OR size(assist_ids) = 0) AS unassisted_kills"
            ),
            F.count_distinct("match_id").alias("matches"),
        )
    )


def find_score_mismatches(
    participants: DataFrame, frames: DataFrame, events: DataFrame
) -> DataFrame:
    """Find players whose final score differs from the kill events, in matches with a timeline."""
    ids_by_stat = {
        "kills": "array(killer_id)",
        "deaths": "array(victim_id)",
        "assists": "assist_ids",
    }
    map_args = ", ".join(
        f"'{stat}', array_distinct({ids})" for stat, ids in ids_by_stat.items()
    )
    event_counts = (
        filter_kill_events(events)
        .selectExpr("match_id", f"explode(map({map_args})) AS (stat, ids)")
        .selectExpr("match_id", "stat", "explode(ids) AS participant_id")
        .groupBy(*PARTICIPANTS.keys)
        .agg(
            *(
                F.expr(f"count_if(stat = '{stat}') AS event_{stat}")
                for stat in ids_by_stat
            )
        )
    )
    score_exprs = (
        c
        for stat in ids_by_stat
        for c in (stat, f"zeroifnull(event_{stat}) AS event_{stat}")
    )
    return (
        participants.join(event_counts, list(PARTICIPANTS.keys), "left")
        .selectExpr(*PARTICIPANTS.keys, *score_exprs)
        .filter(" OR ".join(f"NOT {stat} <=> event_{stat}" for stat in ids_by_stat))
        .join(frames.select("match_id").distinct(), "match_id")
    )


def kill_gold_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the killer's and victim's last known gold and level as of each kill."""
    return kill_context(
        *open_silver(spark, folder).read_all(
            KILLS.only("type", "timestamp", KILLER_ID, VICTIM_ID),
            timestamped_participant_frames("total_gold", "level"),
        )
    )


def team_fights(spark: SparkSession, folder: str) -> DataFrame:
    """Group kills that occur in quick succession into numbered fights."""
    projection = KILLS.only("type", "timestamp", KILLER_ID, VICTIM_ID, ASSIST_IDS)
    return detect_fights(open_silver(spark, folder).read(projection))


def kill_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return kill counts by map location and ten-minute game phase."""
    return kills_per_cell(
        *open_silver(spark, folder).read_all(
            KILLS.only("type", "timestamp", POSITION_X, POSITION_Y, ASSIST_IDS),
            MATCHES.only("map_id"),
        )
    )


def timeline_kill_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Return players whose final kills, deaths or assists do not match the timeline kill events."""
    return find_score_mismatches(
        *open_silver(spark, folder).read_all(
            PARTICIPANTS.only("kills", "deaths", "assists"),
            FRAMES.only(),
            KILLS.only("type", KILLER_ID, VICTIM_ID, ASSIST_IDS),
        )
    )
