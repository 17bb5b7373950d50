"""Builders for test documents and tables. All ids, names and values are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from matchlake.bronze.tables import BRONZE_TABLES
from matchlake.sources.feeds import API_CALLS, API_RESPONSES, RUN_LOG_LINES

INPUT_TABLES = {
    t.name: t for t in (*BRONZE_TABLES, API_RESPONSES, API_CALLS, RUN_LOG_LINES)
}
LANES = ("TOP", "JUNGLE", "MIDDLE", "BOTTOM", "UTILITY")
START_TIME = datetime(2025, 3, 1, tzinfo=UTC)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table as `<name>.parquet`, in several row groups."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name].schema))
        pq.write_table(
            table, folder / f"{name}.parquet", row_group_size=len(rows) // 3 + 1
        )
    return str(folder)


def to_json_text(document) -> str:
    return document if isinstance(document, str) else json.dumps(document)


def make_bronze_row(key: str, document, day: float = 0, region: str = "euw") -> dict:
    """Build a row for any of the six bronze tables. String documents are stored unchanged."""
    return {
        "puuid": key,
        "match_id": key,
        "raw_json": to_json_text(document),
        "ingested_at": START_TIME + timedelta(days=day),
        "endpoint": "/test",
        "status_code": 200,
        "region": region,
    }


def make_participant(participant_id: int, **overrides) -> dict:
    """Build a participant. Ids 1-5 are on the winning team 100; 6-10 are their lane opponents."""
    return {
        "participantId": participant_id,
        "teamId": 100 if participant_id <= 5 else 200,
        "teamPosition": LANES[(participant_id - 1) % 5],
        "puuid": f"player{participant_id}",
        "championId": participant_id,
        "championName": f"Champion{participant_id}",
        "win": participant_id <= 5,
        "kills": participant_id,
        "deaths": 2,
        "assists": 3,
        "goldEarned": 1000 * participant_id,
        "totalDamageDealtToChampions": 500 * participant_id,
        "totalMinionsKilled": 20 * participant_id,
        "visionScore": 10,
        "timePlayed": 1500,
    } | overrides


def make_team(team_id: int, **overrides) -> dict:
    is_winner = team_id == 100
    return {
        "teamId": team_id,
        "win": is_winner,
        "bans": [{"championId": 20 + turn, "pickTurn": turn} for turn in range(1, 6)],
        "objectives": {
            name: {"first": is_winner, "kills": 1}
            for name in (
                "baron",
                "champion",
                "dragon",
                "inhibitor",
                "riftHerald",
                "tower",
            )
        },
    } | overrides


def make_match_detail(match_id: str | None, **overrides) -> dict:
    info = {
        "gameId": 1,
        "gameVersion": "31.10.428.1207",
        "gameEndTimestamp": 1_740_000_000_000,
        "mapId": 11,
        "queueId": 420,
        "teams": [make_team(100), make_team(200)],
        "participants": [
            make_participant(participant_id) for participant_id in range(1, 11)
        ],
    }
    return {
        "metadata": {"dataVersion": "2", "matchId": match_id},
        "info": info | overrides,
    }


def make_participant_frame(participant_id: int, minute: int, **overrides) -> dict:
    return {
        "participantId": participant_id,
        "currentGold": 10 * minute,
        "goldPerSecond": 2,
        "jungleMinionsKilled": 0,
        "level": 1 + minute // 3,
        "minionsKilled": 6 * minute,
        "position": {"x": 100 * participant_id, "y": 50 * minute},
        "timeEnemySpentControlled": 0,
        "totalGold": 500 + minute * (200 + 20 * participant_id),
        "xp": 150 * minute,
    } | overrides


def make_frame(minute: int, **overrides) -> dict:
    participant_frames = {
        str(n): make_participant_frame(n, minute) for n in range(1, 11)
    }
    return {
        "timestamp": minute * 60_000,
        "participantFrames": participant_frames,
        "events": [],
    } | overrides


def make_timeline(match_id: str | None, frames: list | None = None) -> dict:
    frames = [make_frame(minute) for minute in range(21)] if frames is None else frames
    return {
        "metadata": {"matchId": match_id},
        "info": {"frameInterval": 60_000, "frames": frames},
    }


def make_ladder_entry(puuid: str | None, **overrides) -> dict:
    return {
        "puuid": puuid,
        "leagueId": "league",
        "queueType": "RANKED_SOLO_5x5",
        "tier": "MASTER",
        "rank": "I",
        "leaguePoints": 100,
        "wins": 10,
        "losses": 5,
        "veteran": False,
        "inactive": False,
        "freshBlood": True,
        "hotStreak": False,
    } | overrides


def make_api_response(sequence_number: int, path: str, body, **overrides) -> dict:
    return {
        "response_id": sequence_number,
        "received_at": START_TIME + timedelta(seconds=sequence_number),
        "region": "euw",
        "path": path,
        "status_code": 200,
        "content_type": "application/json;charset=utf-8",
        "body": None if body is None else to_json_text(body),
    } | overrides


def make_api_call(sequence_number: int, seconds: float, **overrides) -> dict:
    return {
        "call_id": sequence_number,
        "request_id": sequence_number,
        "run_id": "run",
        "route": "europe",
        "requested_at": START_TIME + timedelta(seconds=seconds),
        "path": "/lol/match/v5/matches/M1",
        "attempt": 1,
        "status_code": 200,
        "content_type": "application/json",
        "latency_ms": 100,
    } | overrides


def make_log_line(
    line_id: int, entry, file_path: str = "_logs/run/asset.jsonl"
) -> dict:
    return {"line_id": line_id, "file_path": file_path, "line": to_json_text(entry)}


def make_log_entry(seconds: float = 0, **overrides) -> dict:
    return {
        "run_id": "run",
        "asset_name": "asset",
        "endpoint": "",
        "severity": "INFO",
        "event_type": "event",
        "message": "message",
        "ts": f"{START_TIME + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%S.%fZ}",
    } | overrides
