"""Catalog of the eleven silver tables, organized by load group."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from matchlake.bronze.tables import BronzeTable
from matchlake.silver.matches import BANS, MATCHES, OBJECTIVES, TEAMS
from matchlake.silver.participants import PARTICIPANTS
from matchlake.silver.players import ACCOUNTS, LEAGUE_ENTRIES, SUMMONERS
from matchlake.silver.table import SilverTable
from matchlake.silver.timelines import EVENTS, FRAMES, PARTICIPANT_FRAMES

MATCH_TABLES = (MATCHES, PARTICIPANTS, TEAMS, BANS, OBJECTIVES)
TIMELINE_TABLES = (FRAMES, PARTICIPANT_FRAMES, EVENTS)
PLAYER_TABLES = (LEAGUE_ENTRIES, SUMMONERS, ACCOUNTS)
SILVER_TABLES = (*MATCH_TABLES, *TIMELINE_TABLES, *PLAYER_TABLES)


def group_by_source(
    tables: Iterable[SilverTable],
) -> dict[BronzeTable, list[SilverTable]]:
    """Group silver tables by bronze source so each group can share a single scan."""
    groups = defaultdict(list)
    for table in tables:
        groups[table.source].append(table)
    return dict(groups)
