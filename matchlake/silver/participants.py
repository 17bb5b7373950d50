"""Silver table of end-of-game stats, with one row per player per match."""

from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType

from matchlake.bronze.tables import MATCH_DETAILS_RAW
from matchlake.functions.text import to_snake_case
from matchlake.silver.fields import MATCH_ID, text, typed_field
from matchlake.silver.table import SilverTable

PARTICIPANT = "info.participants[]"

# Placeholder puuid values that do not identify a real player.
NON_PLAYER_PUUIDS = ("", "BOT")

# Scalar fields of the API's participant object, in column order. Unlisted scalars are dropped.
_SCALAR_FIELDS = """
    participantId teamId championId championName championTransform kills deaths assists win
    puuid riotIdGameName riotIdTagline summonerId summonerLevel summonerName profileIcon
    role lane individualPosition teamPosition eligibleForProgression
    champExperience champLevel goldEarned goldSpent
    item0 item1 item2 item3 item4 item5 item6 itemsPurchased consumablesPurchased
    visionScore visionWardsBoughtInGame sightWardsBoughtInGame
    wardsKilled wardsPlaced detectorWardsPlaced
    totalMinionsKilled neutralMinionsKilled
    totalAllyJungleMinionsKilled totalEnemyJungleMinionsKilled
    killingSprees largestKillingSpree largestMultiKill largestCriticalStrike
    doubleKills tripleKills quadraKills pentaKills unrealKills longestTimeSpentLiving
    totalDamageDealt totalDamageDealtToChampions physicalDamageDealt physicalDamageDealtToChampions
    magicDamageDealt magicDamageDealtToChampions trueDamageDealt trueDamageDealtToChampions
    totalDamageTaken physicalDamageTaken magicDamageTaken trueDamageTaken damageSelfMitigated
    damageDealtToBuildings damageDealtToObjectives damageDealtToTurrets damageDealtToEpicMonsters
    totalDamageShieldedOnTeammates totalHeal totalHealsOnTeammates totalUnitsHealed
    totalTimeCCDealt timeCCingOthers timePlayed totalTimeSpentDead
    turretKills turretTakedowns turretsLost inhibitorKills inhibitorTakedowns inhibitorsLost
    nexusKills nexusTakedowns nexusLost objectivesStolen objectivesStolenAssists
    baronKills dragonKills firstBloodKill firstBloodAssist firstTowerKill firstTowerAssist
    gameEndedInEarlySurrender gameEndedInSurrender teamEarlySurrendered
    spell1Casts spell2Casts spell3Casts spell4Casts
    summoner1Casts summoner1Id summoner2Casts summoner2Id
    allInPings assistMePings basicPings commandPings dangerPings enemyMissingPings
    enemyVisionPings getBackPings holdPings needVisionPings onMyWayPings pushPings
    retreatPings visionClearedPings
    placement subteamPlacement playerSubteamId
    playerAugment1 playerAugment2 playerAugment3 playerAugment4 playerAugment5 playerAugment6
    roleBoundItem
    PlayerScore0 PlayerScore1 PlayerScore2 PlayerScore3 PlayerScore4 PlayerScore5
    PlayerScore6 PlayerScore7 PlayerScore8 PlayerScore9 PlayerScore10 PlayerScore11
""".split()

# Type overrides for the non-integer scalar fields.
_STRING_FIELDS = """
    championName puuid riotIdGameName riotIdTagline summonerId summonerName
    role lane individualPosition teamPosition
""".split()
_BOOLEAN_FIELDS = """
    win eligibleForProgression firstBloodKill firstBloodAssist firstTowerKill firstTowerAssist
    gameEndedInEarlySurrender gameEndedInSurrender teamEarlySurrendered
""".split()
_DOUBLE_FIELDS = [f"PlayerScore{number}" for number in range(2, 9)]

SCALAR_TYPES = (
    dict.fromkeys(_SCALAR_FIELDS, LongType())
    | dict.fromkeys(_STRING_FIELDS, StringType())
    | dict.fromkeys(_BOOLEAN_FIELDS, BooleanType())
    | dict.fromkeys(_DOUBLE_FIELDS, DoubleType())
)

# Nested objects kept as JSON strings. On write, challenges is expanded to one column per key.
NESTED_FIELDS = ("challenges", "perks", "missions", "PlayerBehavior")

PARTICIPANTS = SilverTable(
    name="match_participants",
    source=MATCH_DETAILS_RAW,
    row_path=PARTICIPANT,
    keys=("match_id", "participant_id"),
    fields=(
        MATCH_ID,
        *(
            typed_field(f"{PARTICIPANT}.{name}", data_type)
            for name, data_type in SCALAR_TYPES.items()
        ),
        *(
            text(f"{PARTICIPANT}.{name}", f"{to_snake_case(name)}_json")
            for name in NESTED_FIELDS
        ),
    ),
)
