"""Game reports on synthetic rows, with hand-computed results for ties, boundaries and nulls."""

import pytest

from matchlake.analytics import champions, kills, loadouts, objectives, players, vision
from tests.compare import collect_sorted_rows

KILL_EVENT_TYPE = "CHAMPION_KILL"


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame in the JVM from a schema and rows."""

    def to_sql_literal(value: object) -> str:
        if isinstance(value, list):
            return f"array({', '.join(map(to_sql_literal, value))})"
        return "NULL" if value is None else repr(value)

    def build_df(schema: str, *rows: tuple):
        structs = ", ".join(
            f"cast(struct({', '.join(map(to_sql_literal, row))}) AS struct<{schema}>)"
            for row in rows
        )
        return spark.sql(f"SELECT inline(array({structs}))")

    return build_df


def test_patch_rates_use_only_ranked_games_and_deduplicate_bans(table):
    matches_df = table(
        "match_id string, queue_id long, game_version string",
        ("A", 420, "31.9.1"),
        ("B", 420, "31.9.2"),
        ("C", 450, "31.9.1"),
    )
    picks_df = table(
        "match_id string, champion_id long, win boolean",
        ("A", 1, True),
        ("B", 1, None),
        ("C", 1, False),
    )
    bans_df = table("match_id string, champion_id long", ("A", 2), ("A", 2), ("B", -1))
    assert collect_sorted_rows(
        champions.patch_rates(matches_df, picks_df, bans_df)
    ) == [
        ("31.9", 1, 2, 2, 0, 1.0, 0.0, 1.0),
        ("31.9", 2, 2, 0, 1, 0.0, 0.5, None),
    ]


def test_patch_rate_changes_follow_version_order_and_skip_gaps(table):
    rates_df = table(
        "patch string, champion_id long, picks long, pick_rate double, win_rate double",
        ("31.10", 1, 4, 0.5, 0.25),
        ("31.9", 1, 2, 0.25, 0.5),
        ("UNKNOWN", 1, 1, 1.0, 1.0),
        ("31.9", 2, 1, 0.5, 0.5),
        ("31.11", 2, 1, 0.5, 0.5),
    )
    assert collect_sorted_rows(champions.patch_rate_changes(rates_df)) == [
        ("31.10", 1, "31.9", 4, 2, 0.25, -0.25)
    ]


def test_hardest_opponents_break_ties_by_games_then_id(table):
    records = [(2, 1, 0), (3, 2, 1), (4, 2, 1), (5, 4, 2), (6, 2, 0)]
    schema = "lane string, champion_id long, opponent_id long, games long, wins long"
    opponents_df = champions.hardest_opponents(
        table(schema, *(("TOP", 1, *r) for r in records))
    )
    assert collect_sorted_rows(opponents_df, "place", "opponent_id") == [
        (1, 6),
        (2, 5),
        (3, 3),
    ]


def test_synergy_uses_individual_champion_win_rates_as_baseline(table):
    outcomes = {"A": True, "B": True, "C": False, "D": False, "E": None}
    lineups = {"A": [1, 2], "B": [1, 2, 2], "C": [1, 3], "D": [1], "E": [1, 2]}
    synergies_df = champions.synergies(
        table(
            "match_id string, queue_id long",
            *((match_id, 420) for match_id in outcomes),
        ),
        table(
            "match_id string, team_id long, win boolean",
            *((k, 100, outcomes[k]) for k in outcomes),
        ),
        table(
            "match_id string, team_id long, champion_id long",
            *(
                (match_id, 100, champion)
                for match_id, lineup in lineups.items()
                for champion in lineup
            ),
        ),
    )
    assert collect_sorted_rows(synergies_df) == [(1, 2, 2, 2, 1.0, 0.75)]


def test_fight_gap_threshold_is_fifteen_seconds_inclusive(table):
    events_df = table(
        "match_id string, type string, timestamp long, killer_id long, victim_id long,"
        " assist_ids array<long> ",
        ("A", KILL_EVENT_TYPE, 0, 1, 6, [2, 2]),
        ("A", KILL_EVENT_TYPE, 0, 0, 7, None),
        ("A", KILL_EVENT_TYPE, 15_000, 1, 8, []),
        ("A", KILL_EVENT_TYPE, 30_001, 3, 9, None),
        ("A", KILL_EVENT_TYPE, 30_002, 3, 10, None),
        ("A", KILL_EVENT_TYPE, None, 4, 5, None),
    )
    assert collect_sorted_rows(kills.detect_fights(events_df)) == [
        ("A", 1, 0, 15_000, 3, 5)
    ]


def test_heatmap_cells_and_phases_round_down(table):
    events_df = table(
        "match_id string, type string, assist_ids array<long>, timestamp long,"
        " position_x long, position_y long",
        ("A", KILL_EVENT_TYPE, None, 599_999, -1, 999),
        ("A", KILL_EVENT_TYPE, [2], 0, -1000, 0),
        ("A", KILL_EVENT_TYPE, [], 600_000, 0, 1000),
        ("A", KILL_EVENT_TYPE, [], 0, None, 0),
    )
    cells_df = kills.kills_per_cell(
        events_df, table("match_id string, map_id long", ("A", 11))
    )
    assert collect_sorted_rows(cells_df) == [
        (11, 0, -1, 0, 2, 1, 1),
        (11, 10, 0, 1, 1, 1, 1),
    ]


def test_null_score_is_a_mismatch_and_duplicate_assists_count_once(table):
    scores_df = table(
        "match_id string, participant_id long, kills long, deaths long, assists long",
        ("A", 1, 1, 0, 0),
        ("A", 2, 0, 0, 1),
        ("A", 6, None, 1, 0),
        ("no timeline", 1, 9, 9, 9),
    )
    events_df = table(
        "match_id string, type string, assist_ids array<long>, killer_id long, victim_id long",
        ("A", KILL_EVENT_TYPE, [2, 2], 1, 6),
    )
    mismatches_df = kills.find_score_mismatches(
        scores_df, table("match_id string", ("A",), ("A",)), events_df
    )
    assert collect_sorted_rows(mismatches_df) == [("A", 6, None, 0, 1, 1, 0, 0)]


def test_only_immediate_undo_of_same_item_cancels_purchase(table):
    buy, undo = "ITEM_PURCHASED", "ITEM_UNDO"
    actions = [
        (buy, 1),
        (undo, 1),
        (buy, 2),
        (buy, None),
        (buy, 3),
        (undo, 2),
        (buy, 4),
        (buy, 5),
    ]
    events_df = table(
        "match_id string, participant_id long, frame_index long, event_index long, type string,"
        " item_id long, before_id long",
        *(
            ("A", 1, *divmod(n, 3), event_type, item, item)
            for n, (event_type, item) in enumerate(actions)
        ),
        ("A", 2, 3, 0, buy, 1, None),
    )
    schema = "match_id string, participant_id long, champion_id long, win boolean"
    participants_df = table(schema, ("A", 1, 7, True), ("A", 2, 8, True))
    assert collect_sorted_rows(loadouts.opening_builds(participants_df, events_df)) == [
        (7, 1, "2>3>4", 1, 1.0)
    ]


def test_keystone_is_first_perk_of_primary_style(table):
    perks = (
        '{"styles": [{"description": "subStyle", "selections": [{"perk": 1}]},'
        ' {"description": "primaryStyle", "selections": [{"perk": %d}, {"perk": 2}]}]}'
    )
    choices = [
        (True, perks % 8),
        (False, perks % 8),
        (None, perks % 8),
        (None, perks % 9),
    ]
    schema = "champion_id long, win boolean, perks_json string"
    rates_df = loadouts.keystone_rates(
        table(schema, (7, True, "{}"), *((7, *c) for c in choices))
    )
    assert collect_sorted_rows(rates_df) == [
        (7, 8, 3, 0.75, 0.5),
        (7, 9, 1, 0.25, None),
    ]


def test_ward_counts_include_unknown_players_and_types(table):
    events_df = table(
        "match_id string, type string, timestamp long, creator_id long, killer_id long,"
        " ward_type string",
        ("A", "WARD_PLACED", 299_999, 1, 2, "SIGHT"),
        ("A", "WARD_KILL", 300_000, 1, 2, None),
        ("A", "WARD_PLACED", 300_000, 0, None, None),
        ("A", "WARD_PLACED", None, 1, None, "SIGHT"),
    )
    schema = "match_id string, participant_id long, team_position string"
    counts_df = vision.ward_counts(
        events_df, table(schema, ("A", 1, "TOP"), ("A", 2, ""))
    )
    assert collect_sorted_rows(counts_df) == [
        ("TOP", "SIGHT", 0, 1, 0),
        ("UNKNOWN", "UNKNOWN", 5, 1, 1),
    ]


def test_career_stats_treat_zero_deaths_as_one_and_break_ties_by_lowest_champion_id(
    table,
):
    participants_df = table(
        "match_id string, puuid string, champion_id long, win boolean, kills long, deaths long,"
        " assists long",
        ("A", "p", 9, True, 2, 0, 1),
        ("B", "p", 4, None, None, None, 2),
        ("C", "p", None, False, 0, 0, 0),
        ("D", "p", None, False, 0, 0, 0),
    )
    matches_df = table("match_id string, game_end_timestamp long", ("A", 20), ("B", 10))
    assert collect_sorted_rows(players.career_stats(participants_df, matches_df)) == [
        ("p", 4, 1, 5.0, 4, 20)
    ]


def test_tied_players_share_rank_and_next_rank_is_skipped(table):
    entries = [
        ("a", "MASTER", "I", 0),
        ("b", "GOLD", "I", 5),
        ("c", "GOLD", "I", 5),
        ("d", "GOLD", "I", 4),
        ("e", "GOLD", "II", 99),
        ("f", "gold", "I", 99),
    ]
    schema = (
        "region string, queue_type string, puuid string, tier string, rank string,"
        " league_points long"
    )
    standings_df = players.standings(
        table(schema, *(("euw", "solo", *entry) for entry in entries))
    )
    expected = [("a", 1, 5), ("b", 2, 5), ("c", 2, 5), ("d", 4, 5), ("e", 5, 5)]
    assert (
        collect_sorted_rows(standings_df, "puuid", "standing", "ladder_size")
        == expected
    )


def test_objectives_are_numbered_per_match(table):
    times = [("A", 100), ("A", 400), ("B", 200), ("B", None)]
    events_df = table(
        "match_id string, timestamp long, type string, monster_type string, building_type string",
        *((*time, objectives.MONSTER, "DRAGON", None) for time in times),
    )
    patches_df = table("match_id string, patch string", ("A", "31.9"), ("B", "31.9"))
    assert collect_sorted_rows(
        objectives.objective_timing_stats(events_df, patches_df)
    ) == [
        ("31.9", "DRAGON", 1, 2, 100, 150.0, None),
        ("31.9", "DRAGON", 2, 1, 400, 400.0, 300.0),
    ]
