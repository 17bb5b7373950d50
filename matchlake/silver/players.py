"""Silver league entry, summoner and account tables. Each keeps the earliest record per player."""

from matchlake.bronze.tables import ACCOUNTS_RAW, LEAGUE_ENTRIES_RAW, SUMMONERS_RAW
from matchlake.silver.fields import lenient_boolean_field, lenient_long_field, text
from matchlake.silver.table import SilverTable

LEAGUE_ENTRIES = SilverTable(
    name="league_entries",
    source=LEAGUE_ENTRIES_RAW,
    row_path="",
    keys=("puuid",),
    fields=(
        text("puuid"),
        text("leagueId"),
        text("queueType"),
        text("tier"),
        text("rank"),
        lenient_long_field("leaguePoints"),
        lenient_long_field("wins"),
        lenient_long_field("losses"),
        lenient_boolean_field("veteran", "is_veteran"),
        lenient_boolean_field("inactive", "is_inactive"),
        lenient_boolean_field("freshBlood", "is_fresh_blood"),
        lenient_boolean_field("hotStreak", "is_hot_streak"),
    ),
)

SUMMONERS = SilverTable(
    name="summoners",
    source=SUMMONERS_RAW,
    row_path="",
    keys=("puuid",),
    fields=(
        text("puuid"),
        lenient_long_field("profileIconId"),
        lenient_long_field("revisionDate"),
        lenient_long_field("summonerLevel"),
    ),
)

ACCOUNTS = SilverTable(
    name="accounts",
    source=ACCOUNTS_RAW,
    row_path="",
    keys=("puuid",),
    fields=(text("puuid"), text("gameName"), text("tagLine")),
)
