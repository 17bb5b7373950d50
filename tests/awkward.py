"""A small edge-case dataset covering all nine input tables.

All data is synthetic, and the malformed payloads are corrupted on purpose.
"""

import json
from random import Random

from tests.builders import (
    make_api_call,
    make_match_detail,
    make_frame,
    make_ladder_entry,
    make_log_entry,
    make_log_line,
    make_participant,
    make_bronze_row,
    make_api_response,
    make_participant_frame,
    make_team,
    make_timeline,
)

ERROR_RESPONSE_BODY = {"status": {"message": "not found", "status_code": 404}}
EDGE_CASE_NAMES = [
    'a "b", c',
    "two\nlines",
    "cr\rlf",
    " padded ",
    "back\\slash",
    "",
    None,
    "#Émile😀",
]
PLAYERS = [f"p{number}" for number in range(30)] + ["P0", "é"]
WRONG_TYPE_VALUES = [None, "7", 1.5, True, "n/a", [1], {"a": 1}]
VERSIONS = ["31.9.1.1", "31.9.2.1", "31.10.1.1", "31.10.1.1", "31.11.5", "31", "", None]
LOG_EVENTS = """
    stage_start stage_complete batch_written silver_chunk_written rate_limit.throttle
""".split()
CHALLENGES = [
    None,
    {},
    {
        "kda": 2,
        "12AssistStreakCount": 0,
        "HealFromMapSources": 1,
        "items": [3, 1, 3],
        "gone": None,
    },
    {"kda": 2.5, "items": [], "flag": True, "mixed": 1, "a.b`c": 4, "whole": 2.0},
    {
        "mixed": "12",
        "nested": {"a": 1},
        "words": ["a"],
        "gaps": [1, None],
        "aB": 1,
        "ab": 2,
    },
    {"soloKills": 1, "SoloKills": 2},
    {"SoloKills": 3, "soloKills": 4},
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    random = Random(seed)
    tables = {
        "match_details_raw": _make_match_detail_rows(random),
        "match_timelines_raw": _make_timeline_rows(random),
        "league_entries_raw": _make_per_player_rows(random, _make_ladder_entry),
        "accounts_raw": _make_per_player_rows(random, _make_account),
        "summoners_raw": _make_per_player_rows(random, _make_summoner),
        "match_ids_raw": _make_per_player_rows(random, _make_match_ids),
        "api_responses": _make_api_response_rows(random),
        "api_calls": _make_api_call_rows(random),
        "run_log_lines": _make_log_line_rows(random),
    }
    for rows in tables.values():
        random.shuffle(rows)
    return tables


def _make_malformed_payloads(document) -> list[str]:
    """Return invalid payloads for `document`: truncated, with trailing data, misquoted or unrelated."""
    text = json.dumps(document)
    truncated = [text[: len(text) * share // 7] for share in range(1, 7)]
    unrelated = [
        "",
        "null",
        "12",
        "[]",
        "<html>",
        json.dumps(ERROR_RESPONSE_BODY),
        '{"status": null}',
    ]
    return [
        *truncated,
        text[:-1],
        f"{text} x",
        f"{text},{text}",
        text.replace('"', "'"),
        *unrelated,
    ]


def _corrupt_fields(
    random: Random, record: dict, field_names: list[str], share: float = 0.04
) -> dict:
    """With probability `share`, drop each named field or give it a value of the wrong type."""
    for name in field_names:
        if name in record and random.random() < share:
            record[name] = random.choice(WRONG_TYPE_VALUES)
            if random.random() < 0.3:
                del record[name]
    return record


def _make_participant(random: Random, participant_id: int, team_a_wins: bool) -> dict:
    champion_id = random.choice([1, 2, 3]) + (participant_id % 5) * 2
    keystone = random.choice([8, 9])
    styles = [
        {"description": "subStyle", "selections": [{"perk": 1}]},
        {
            "description": "primaryStyle",
            "selections": [{"perk": keystone}, {"perk": 2}],
        },
        {"description": "primaryStyle", "selections": []},
    ]
    participant = make_participant(
        participant_id,
        puuid=random.choice([*PLAYERS, "BOT", "BOT", "", None]),
        championId=champion_id,
        championName=(
            random.choice(EDGE_CASE_NAMES)
            if random.random() < 0.12
            else f"Champion{champion_id}"
        ),
        win=team_a_wins == (participant_id <= 5),
        kills=random.randrange(4),
        challenges=random.choice(CHALLENGES),
        perks=random.choice([None, {}, *[{"styles": random.sample(styles, 2)}] * 4]),
    )
    if random.random() < 0.1:
        participant["teamPosition"] = random.choice(["", None, "TOP", "top"])
    if random.random() < 0.05:
        participant["newField"] = random.choice([1, None, {"a": 1}])
    field_names = [
        "participantId",
        "teamId",
        "championId",
        "win",
        "kills",
        "deaths",
        "visionScore",
    ]
    return _corrupt_fields(random, participant, field_names, share=0.02)


def _make_team(random: Random, team_id: int, team_a_wins: bool) -> dict:
    bans = [
        {"championId": random.choice([-1, 1, 2, 30]), "pickTurn": random.randrange(6)}
        for _ in range(4)
    ]
    objectives = {
        name: _corrupt_fields(
            random,
            {"first": random.random() < 0.6, "kills": 2},
            ["first", "kills"],
            0.1,
        )
        for name in random.sample(
            ["baron", "Baron", "riftHerald", "rift_herald", "bigCC"], 3
        )
    }
    if random.random() < 0.1:
        objectives["odd"] = random.choice([None, 3])
    team = make_team(
        team_id,
        win=team_a_wins == (team_id == 100),
        bans=[_corrupt_fields(random, ban, list(ban), 0.1) for ban in bans],
        objectives=objectives,
        feats={
            "FIRST_BLOOD": {"featState": random.choice([0, 1, "1"])},
            "FIRST_TURRET": None,
        },
    )
    return _corrupt_fields(random, team, list(team))


def _make_match_detail(random: Random, match_id: str | None, players: int = 10) -> dict:
    team_a_wins = random.random() < 0.5
    document = make_match_detail(
        match_id,
        gameId=random.randrange(100),
        gameVersion=random.choice(VERSIONS),
        gameEndTimestamp=random.randrange(10**12),
        queueId=random.choice([420, 420, 420, "420", 450]),
        teams=[
            _make_team(random, team_id, team_a_wins)
            for team_id in (100, 200, random.choice([0, 100]))
        ],
        participants=[
            _make_participant(random, n, team_a_wins) for n in range(1, players + 1)
        ],
    )
    _corrupt_fields(
        random, document["info"], ["gameId", "gameEndTimestamp", "mapId"], 0.1
    )
    if random.random() < 0.3:
        extra_participant = random.choice(
            [None, 5, _make_participant(random, 3, team_a_wins)]
        )
        document["info"]["participants"].insert(
            random.randrange(players), extra_participant
        )
    return document


def _make_match_detail_rows(random: Random) -> list[dict]:
    rows = [
        make_bronze_row(f"M{n}", _make_match_detail(random, f"M{n}"), day=n * 1.5)
        for n in range(30)
    ]
    rows += [
        make_bronze_row("M0", _make_match_detail(random, "M0"), day=1 + n)
        for n in range(20)
    ]
    rows += [
        make_bronze_row("M1", _make_match_detail(random, "M1", players=16), day=40),
        rows[2],
        rows[2],
    ]
    rows += [
        make_bronze_row(
            "GROWS", _make_match_detail(random, "GROWS", players=n), day=n * 4
        )
        for n in (7, 10)
    ]
    rows += [
        make_bronze_row("FILED_WRONG", _make_match_detail(random, "M40"), day=3),
        make_bronze_row("NO_ID", _make_match_detail(random, None)),
    ]
    rows += [
        make_bronze_row(
            "ABORTED", make_match_detail("ABORTED", teams=[], participants=[])
        )
    ]
    rows += [
        make_bronze_row(
            "MISTYPED",
            make_match_detail("MISTYPED", teams="none", participants={"a": 1}),
        )
    ]
    rows += [make_bronze_row("BARE", {"metadata": {"matchId": "BARE"}})]
    malformed = _make_malformed_payloads(_make_match_detail(random, "M5"))
    return rows + [
        make_bronze_row("M5", text, day=-1 - n, region="kr")
        for n, text in enumerate(malformed)
    ]


def _make_event(random: Random, minute: int) -> dict:
    def pick_participant_id() -> int:
        return random.choice([0, 1, 1, 1, 2, 2, 6, 6, 7, 12])

    position = {"x": random.randrange(-1500, 1500), "y": random.randrange(1500)}
    event_type, fields = random.choice(
        [
            (
                "CHAMPION_KILL",
                {
                    "killerId": pick_participant_id(),
                    "victimId": pick_participant_id(),
                    "position": position,
                },
            ),
            (
                "CHAMPION_KILL",
                {
                    "killerId": pick_participant_id(),
                    "victimId": pick_participant_id(),
                    "position": position,
                },
            ),
            (
                "ITEM_PURCHASED",
                {
                    "participantId": pick_participant_id(),
                    "itemId": random.choice([9, 10]),
                },
            ),
            (
                "ITEM_PURCHASED",
                {
                    "participantId": pick_participant_id(),
                    "itemId": random.choice([9, 10]),
                },
            ),
            (
                "ITEM_UNDO",
                {
                    "participantId": pick_participant_id(),
                    "beforeId": random.choice([9, 10]),
                },
            ),
            (
                "WARD_PLACED",
                {
                    "creatorId": pick_participant_id(),
                    "wardType": random.choice(["SIGHT", None]),
                },
            ),
            ("WARD_KILL", {"killerId": pick_participant_id(), "wardType": "SIGHT"}),
            (
                None,
                {
                    "realTimestamp": 1_740_000_000_000,
                    "deep": [{"participantId": 3, "é": None}],
                },
            ),
        ]
    )
    if event_type == "CHAMPION_KILL" and random.random() < 0.7:
        fields["assistingParticipantIds"] = [
            pick_participant_id() for _ in range(random.randrange(4))
        ]
    fields["timestamp"] = minute * 60_000 + random.choice(
        [0, 0, 15_000, 30_000, 30_001, 45_000]
    )
    return _corrupt_fields(random, fields, list(fields)) | {"type": event_type}


def _make_objective_events(minute: int) -> list[dict]:
    """Build objective kills at fixed intervals, some simultaneous or missing a subtype or timestamp."""
    events_by_interval = {
        3: {"type": "ELITE_MONSTER_KILL", "monsterType": "DRAGON"},
        4: {"type": "BUILDING_KILL", "buildingType": "TOWER_BUILDING"},
        6: {"type": "ELITE_MONSTER_KILL", "monsterType": "DRAGON"},
        7: {"type": "BUILDING_KILL"},
        8: {"type": "ELITE_MONSTER_KILL", "monsterType": "DRAGON", "timestamp": None},
    }
    return [
        {"timestamp": minute * 60_000} | event
        for n, event in events_by_interval.items()
        if minute % n == 0
    ]


def _make_frame(random: Random, minute: int) -> dict:
    participant_frames = {
        str(participant_id): _corrupt_fields(
            random,
            make_participant_frame(
                participant_id,
                minute,
                totalGold=500 * random.randrange(minute, minute + 3),
            ),
            ["totalGold", "xp", "position"],
            share=0.02,
        )
        for participant_id in range(1, 11)
        if random.random() > 0.02
    }
    if random.random() < 0.1:
        participant_frames |= {
            "x": make_participant_frame(1, 0),
            "01": make_participant_frame(1, 99),
            "11": random.choice([None, 4]),
        }
    frame = make_frame(minute, participantFrames=participant_frames)
    frame["events"] = [_make_event(random, minute) for _ in range(random.randrange(12))]
    frame["events"] += _make_objective_events(minute)
    return _corrupt_fields(random, frame, list(frame))


def _make_timeline_rows(random: Random) -> list[dict]:
    def make_document(match_id: str | None, minutes: list[int]) -> dict:
        return make_timeline(
            match_id, [_make_frame(random, minute) for minute in minutes]
        )

    frame_minutes = [
        list(range(23)),
        [0, 4, 6, 8, 12, 15, 15, 23],
        [0, 1, 2],
        [0, 3, 13, 22],
        [],
    ]
    rows = [
        make_bronze_row(
            f"M{n}", make_document(f"M{n}", frame_minutes[n % 5]), day=n + 2
        )
        for n in range(18)
    ]
    rows += [
        make_bronze_row("M0", make_document("M0", list(range(n))), day=3 + n)
        for n in range(12)
    ]
    rows += [
        make_bronze_row("M2", make_document("M2", frame_minutes[1]), day=44),
        rows[1],
        make_bronze_row("X", make_document(None, [0])),
    ]
    rows += [
        make_bronze_row("ORPHAN", make_document("ORPHAN", frame_minutes[1])),
        make_bronze_row("Y", make_document("M40", frame_minutes[1])),
    ]
    rows += [
        make_bronze_row(
            "BARE", {"metadata": {"matchId": "BARE"}, "info": {"frames": 3}}
        )
    ]
    malformed = _make_malformed_payloads(make_document("M6", [0, 5]))
    return rows + [
        make_bronze_row("M6", text, day=-1 - n) for n, text in enumerate(malformed)
    ]


def _make_ladder_entry(random: Random, puuid: str | None) -> dict:
    entry = make_ladder_entry(
        puuid,
        tier=random.choice(["CHALLENGER", "MASTER", "MASTER", "GOLD", "gold", None]),
        rank=random.choice(["I", "I", "IV", "V"]),
        queueType=random.choice(["RANKED_SOLO_5x5"] * 5 + ["RANKED_FLEX_SR", None]),
        leaguePoints=random.choice([0, 50, 50, "50", -3]),
        veteran=random.choice([True, "true", "True", 1, None]),
    )
    return _corrupt_fields(random, entry, ["leaguePoints", "wins", "hotStreak"], 0.15)


def _make_account(random: Random, puuid: str | None) -> dict:
    name = random.choice(EDGE_CASE_NAMES)
    tag = random.choice(["EU", 77])
    return {"puuid": puuid, "gameName": name, "tagLine": tag}


def _make_summoner(random: Random, puuid: str | None) -> dict:
    profile = {
        "profileIconId": 1,
        "revisionDate": 10**12,
        "summonerLevel": random.randrange(500),
    }
    return {"puuid": puuid} | _corrupt_fields(random, profile, list(profile), 0.2)


def _make_match_ids(random: Random, _: str | None) -> list:
    return random.choices(
        ["M0", "M1", "m1", "M1 ", "M25", "N1", "N2", "N3", None, 7, ["M9"]], k=4
    )


def _make_per_player_rows(random: Random, make_payload) -> list[dict]:
    days, regions = [0, 0, 20, 35], ["euw", "kr"]
    rows = [
        make_bronze_row(
            puuid,
            make_payload(random, puuid),
            random.choice(days),
            random.choice(regions),
        )
        for puuid in random.choices(PLAYERS, k=50) + ["p0"] * 25
    ]
    rows += [
        rows[0],
        make_bronze_row("p1", make_payload(random, "ELSEWHERE")),
        make_bronze_row("p2", make_payload(random, None)),
    ]
    return rows + [
        make_bronze_row("p3", text, day=-1)
        for text in _make_malformed_payloads(make_payload(random, "p3"))
    ]


def _make_api_response_rows(random: Random) -> list[dict]:
    def make_ladder_page() -> list:
        puuids = random.choices([*PLAYERS[:4], "new1", "new2", "new3", None], k=4)
        return [*(_make_ladder_entry(random, puuid) for puuid in puuids), None, 3]

    def make_path_and_body() -> tuple[str, object]:
        puuid = random.choice([*PLAYERS, "new1", "new2", "stranger", "", "a/b"])
        match_id = random.choice(["M0", "M25", "N1", "N2", "N9", "m1", "by-puuid"])
        return random.choice(
            [
                (
                    f"/lol/league-exp/v4/entries/Q/MASTER/I?page={random.randrange(1, 5)}",
                    make_ladder_page(),
                ),
                (
                    f"/riot/account/v1/accounts/by-puuid/{puuid}",
                    _make_account(random, puuid),
                ),
                (
                    f"/lol/summoner/v4/summoners/by-puuid/{puuid}",
                    _make_summoner(random, puuid),
                ),
                (f"/lol/match/v5/matches/by-puuid/{puuid}/ids", ["N9", "N8"]),
                (f"/lol/match/v5/matches/{match_id}", {"metadata": {"matchId": "é"}}),
                (f"/lol/match/v5/matches/{match_id}/timeline", '{"name": "é😀"}'),
                (
                    random.choice(
                        ["/lol/status", f"//lol/match/v5/matches/{match_id}", ""]
                    ),
                    {},
                ),
            ]
        )

    rows = []
    for response_id in range(500):
        path, body = make_path_and_body()
        row = make_api_response(
            response_id,
            path,
            random.choice([body] * 6 + [None, ERROR_RESPONSE_BODY, "{} x", "[{"]),
        )
        row["received_at"] = make_api_response(random.randrange(4), path, None)[
            "received_at"
        ]
        row["status_code"] = random.choice(
            [200] * 9 + [204, 401, 403, 404, 404, 429, 500, None]
        )
        if random.random() < 0.2:
            row["content_type"] = random.choice([None, "text/html", "Application/JSON"])
        rows.append(row)
    return rows + rows[:100]


def _make_api_call_rows(random: Random) -> list[dict]:
    limit_headers = [
        *[
            "20:1,100:120",
            " 5 : 10 ,+30:600,",
            "5:10,5:10,6:10",
            "x:y,0:5,-1:5,3:2:1,4:1",
        ]
        * 2,
        *[None, "", "n/a", "1.5:2", "9:100000000000000000"],
    ]
    count_headers = [
        None,
        "",
        "16:1,79:120",
        "x:y, 4 :x",
        "-2:1,0:1,9:9",
        "3",
        "30:1:1,25:1",
    ]
    rows = [
        make_api_call(
            call_id,
            random.choice([0, 118, 119, 120, 239, 240, 299, 300, 86_399])
            + random.randrange(9) / 4,
            request_id=call_id // 3,
            run_id=random.choice(["backfill"] * 4 + ["Backfill"]),
            route=random.choice(["europe"] * 5 + ["asia"]),
            path=random.choice(
                ["/lol/match/v5/matches/M1"] * 4 + ["//lol/match//v5/x", "", "/a/"]
            ),
            attempt=random.randrange(1, 9),
            status_code=random.choice([200, 200, 200, 401, 404, 429, 503, None]),
            content_type=random.choice(
                ["application/json", "application/json", "text/html", None]
            ),
            latency_ms=random.choice([None, random.randrange(900)]),
            app_limit=random.choice(limit_headers),
            app_count=random.choice(count_headers),
            method_limit=random.choice(limit_headers),
            method_count=random.choice(count_headers),
            retry_after=random.choice([None, "2", "0.5", "soon", "NaN", "1e3", ""]),
        )
        for call_id in range(600)
    ]
    return rows + [rows[0]] * 200 + rows[:50]


def _make_log_line_rows(random: Random) -> list[dict]:
    def make_payload() -> object:
        entry = make_log_entry(
            random.choice([0, 299.999999, 300, 3599, 3600]),
            run_id=random.choice(["a", "a", "b", None]),
            severity=random.choice(
                ["INFO"] * 9 + ["WARNING"] * 9 + ["ERROR", "warning", None]
            ),
            event_type=random.choice(LOG_EVENTS),
            batch=random.choice([50, None]),
            chunk_rows=7,
            wait_seconds=random.choice([0.25, 2, None]),
        )
        if random.random() < 0.15:
            entry["ts"] = random.choice(
                ["2025-03-01T00:04:00Z", "unknown", "2025", None]
            )
        if random.random() < 0.1:
            del entry["endpoint"]
        return (
            random.choice(_make_malformed_payloads(entry))
            if random.random() < 0.15
            else entry
        )

    return [
        make_log_line(n, make_payload(), f"_logs/run/{random.choice('aaaabcd')}.jsonl")
        for n in range(250)
    ]
