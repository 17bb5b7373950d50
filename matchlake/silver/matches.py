"""Silver table definitions for matches, teams, bans and objectives."""

from matchlake.bronze.tables import MATCH_DETAILS_RAW
from matchlake.functions.text import SNAKE_CASE_SQL
from matchlake.silver.fields import (
    MATCH_ID,
    boolean_field,
    lenient_long_field,
    object_key_field,
    long_field,
    text,
)
from matchlake.silver.table import SilverTable

RANKED_QUEUE = 420
LANE_MAP_ID = 11
TEAM_A = 100
TEAM_B = 200

TEAM = "info.teams[]"
_BAN = f"{TEAM}.bans[]"
_OBJECTIVE = f"{TEAM}.objectives.*"
_TEAM_ID = long_field(f"{TEAM}.teamId")

MATCHES = SilverTable(
    name="matches",
    source=MATCH_DETAILS_RAW,
    row_path="",
    keys=("match_id",),
    fields=(
        MATCH_ID,
        text("metadata.dataVersion"),
        text("info.endOfGameResult"),
        lenient_long_field("info.gameCreation"),
        lenient_long_field("info.gameDuration"),
        lenient_long_field("info.gameEndTimestamp"),
        lenient_long_field("info.gameId"),
        text("info.gameMode"),
        text("info.gameName"),
        lenient_long_field("info.gameStartTimestamp"),
        text("info.gameType"),
        text("info.gameVersion"),
        lenient_long_field("info.mapId"),
        text("info.platformId"),
        lenient_long_field("info.queueId"),
        text("info.tournamentCode"),
    ),
)

TEAMS = SilverTable(
    name="match_teams",
    source=MATCH_DETAILS_RAW,
    row_path=TEAM,
    keys=("match_id", "team_id"),
    fields=(MATCH_ID, _TEAM_ID, boolean_field(f"{TEAM}.win")),
)

BANS = SilverTable(
    name="match_teams_bans",
    source=MATCH_DETAILS_RAW,
    row_path=_BAN,
    keys=("match_id", "team_id", "pick_turn"),
    fields=(
        MATCH_ID,
        _TEAM_ID,
        long_field(f"{_BAN}.championId"),
        long_field(f"{_BAN}.pickTurn"),
    ),
)

OBJECTIVES = SilverTable(
    name="match_teams_objectives",
    source=MATCH_DETAILS_RAW,
    row_path=_OBJECTIVE,
    keys=("match_id", "team_id", "objective_name"),
    fields=(
        MATCH_ID,
        _TEAM_ID,
        object_key_field(text(_OBJECTIVE, "objective_name"), SNAKE_CASE_SQL),
        boolean_field(f"{_OBJECTIVE}.first", "is_first"),
        long_field(f"{_OBJECTIVE}.kills"),
    ),
)
