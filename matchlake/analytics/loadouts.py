"""Champion loadout analytics: keystone perks and opening item builds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.functions.json import parse_document
from matchlake.functions.numbers import true_fraction
from matchlake.operators.flatten import build_document_schema
from matchlake.operators.ranking import top_n_per_group
from matchlake.silver.fields import long_field, text
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.readers import open_silver
from matchlake.silver.timelines import BEFORE_ID, ITEM_ID, events_of_types

OPENING_ITEMS = 3

_PURCHASE_EVENTS = events_of_types("ITEM_PURCHASED", "ITEM_UNDO")
_PERKS_SCHEMA = build_document_schema(
    [text("styles[].description"), long_field("styles[].selections[].perk")]
)


def keystone_rates(participants: DataFrame) -> DataFrame:
    """Compute usage and win rates per champion and keystone (the primary style's first perk)."""
    primary_style = (
        "get(filter(perks.styles, style -> style.description = 'primaryStyle'), 0)"
    )
    champion_games = F.sum("games").over(Window.partitionBy("champion_id"))
    return (
        participants.withColumn(
            "perks", F.explode(parse_document("perks_json", _PERKS_SCHEMA))
        )
        .selectExpr(
            "champion_id",
            "win",
            f"get({primary_style}.selections, 0).perk AS keystone_id",
        )
        .dropna(subset=["champion_id", "keystone_id"])
        .groupBy("champion_id", "keystone_id")
        .agg(F.count("*").alias("games"), true_fraction("win").alias("win_rate"))
        .withColumn("use_rate", F.col("games") / champion_games)
        .select("champion_id", "keystone_id", "games", "use_rate", "win_rate")
    )


def opening_builds(
    participants: DataFrame, events: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each champion's `top_n` most common opening builds.

    An opening build is a player's first three purchases, excluding any immediately undone.
    """
    player_keys = list(PARTICIPANTS.keys)
    player_window = Window.partitionBy(*player_keys).orderBy(
        "frame_index", "event_index"
    )
    next_undone_id = F.lead(F.expr("IF(type = 'ITEM_UNDO', before_id, NULL)")).over(
        player_window
    )
    ordered_items = F.expr(
        "sort_array(collect_list(struct(purchase_no, item_id))).item_id"
    )
    builds = (
        events.filter("type IN ('ITEM_PURCHASED', 'ITEM_UNDO')")
        .withColumn("undone_id", next_undone_id)
        .filter(
            "type = 'ITEM_PURCHASED' AND item_id IS NOT NULL AND NOT item_id <=> undone_id"
        )
        .withColumn("purchase_no", F.row_number().over(player_window))
        .filter(F.col("purchase_no") <= OPENING_ITEMS)
        .groupBy(*player_keys)
        .agg(ordered_items.cast("array<string>").alias("items"))
        .filter(F.size("items") == OPENING_ITEMS)
    )
    build_stats = (
        builds.join(participants.dropna(subset="champion_id"), player_keys)
        .groupBy("champion_id", F.array_join("items", ">").alias("build"))
        .agg(F.count("*").alias("games"), true_fraction("win").alias("win_rate"))
    )
    top_builds = top_n_per_group(
        build_stats, ["champion_id"], [F.desc("games"), F.asc("build")], top_n
    )
    return top_builds.select("champion_id", "place", "build", "games", "win_rate")


def keystone_win_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return keystone usage and win rates per champion, parsed from the stored perks JSON."""
    projection = PARTICIPANTS.only("champion_id", "win", "perks_json")
    return keystone_rates(open_silver(spark, folder).read(projection))


def opening_item_builds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each champion's three most common opening builds and their win rates."""
    return opening_builds(
        *open_silver(spark, folder).read_all(
            PARTICIPANTS.only("champion_id", "win"),
            _PURCHASE_EVENTS.only("type", "participant_id", ITEM_ID, BEFORE_ID),
        )
    )
