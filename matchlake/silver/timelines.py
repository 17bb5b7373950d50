"""Silver table definitions for match timelines: frames, participant frames and events."""

from dataclasses import replace

from pyspark.sql.types import ArrayType, LongType

from matchlake.bronze.tables import MATCH_TIMELINES_RAW
from matchlake.functions.text import TRY_CAST_BIGINT_SQL, to_snake_case
from matchlake.silver.fields import (
    MATCH_ID,
    object_key_field,
    long_field,
    index_field,
    text,
    typed_field,
)
from matchlake.silver.frame_contents import FrameChildTable
from matchlake.silver.table import SilverTable

_FRAME = "info.frames[]"
_STATE = f"{_FRAME}.participantFrames.*"
_EVENT = f"{_FRAME}.events[]"
_FRAME_INDEX = index_field(_FRAME, "frame_index")
_FRAME_TIME = long_field(f"{_FRAME}.timestamp")

# Numeric fields of the API's participant frame and its two optional structs, in column order.
STATE_FIELDS = """
    currentGold goldPerSecond jungleMinionsKilled level minionsKilled position.x position.y
    timeEnemySpentControlled totalGold xp
""".split()
_CHAMPION_STATS = """
    abilityHaste abilityPower armor armorPen armorPenPercent attackDamage attackSpeed
    bonusArmorPenPercent bonusMagicPenPercent ccReduction cooldownReduction
    health healthMax healthRegen lifesteal magicPen magicPenPercent magicResist movementSpeed
    omnivamp physicalVamp power powerMax powerRegen spellVamp
""".split()
_DAMAGE_STATS = """
    magicDamageDone magicDamageDoneToChampions magicDamageTaken
    physicalDamageDone physicalDamageDoneToChampions physicalDamageTaken
    totalDamageDone totalDamageDoneToChampions totalDamageTaken
    trueDamageDone trueDamageDoneToChampions trueDamageTaken
""".split()

_STATE_PATHS = [
    *STATE_FIELDS,
    *(f"championStats.{name}" for name in _CHAMPION_STATS),
    *(f"damageStats.{name}" for name in _DAMAGE_STATS),
]

FRAMES = SilverTable(
    name="match_timeline_frames",
    source=MATCH_TIMELINES_RAW,
    row_path=_FRAME,
    keys=("match_id", "frame_index"),
    fields=(MATCH_ID, _FRAME_INDEX, _FRAME_TIME),
)

PARTICIPANT_FRAMES = FrameChildTable(
    name="match_timeline_participant_frames",
    source=MATCH_TIMELINES_RAW,
    frames=FRAMES,
    row_path=_STATE,
    keys=("match_id", "frame_index", "participant_id"),
    fields=(
        MATCH_ID,
        _FRAME_INDEX,
        object_key_field(long_field(_STATE, "participant_id"), TRY_CAST_BIGINT_SQL),
        *(
            long_field(f"{_STATE}.{path}", to_snake_case(path).replace(".", "_"))
            for path in _STATE_PATHS
        ),
    ),
)

EVENTS = FrameChildTable(
    name="match_timeline_events",
    source=MATCH_TIMELINES_RAW,
    frames=FRAMES,
    row_path=_EVENT,
    keys=("match_id", "frame_index", "event_index"),
    fields=(
        MATCH_ID,
        _FRAME_INDEX,
        index_field(_EVENT, "event_index"),
        long_field(f"{_EVENT}.timestamp"),
        long_field(f"{_EVENT}.realTimestamp"),
        text(f"{_EVENT}.type"),
        long_field(f"{_EVENT}.participantId"),
        text(_EVENT, "event_json"),
    ),
    json_column="event_json",
)

# Fields specific to certain event types. They are stored inside `event_json` and extracted as
# columns on demand: `EVENTS.only("type", KILLER_ID)`.
KILLER_ID = long_field(f"{_EVENT}.killerId")
VICTIM_ID = long_field(f"{_EVENT}.victimId")
ASSIST_IDS = typed_field(
    f"{_EVENT}.assistingParticipantIds", ArrayType(LongType()), "assist_ids"
)
POSITION_X = long_field(f"{_EVENT}.position.x", "position_x")
POSITION_Y = long_field(f"{_EVENT}.position.y", "position_y")
CREATOR_ID = long_field(f"{_EVENT}.creatorId")
WARD_TYPE = text(f"{_EVENT}.wardType")
ITEM_ID = long_field(f"{_EVENT}.itemId")
BEFORE_ID = long_field(f"{_EVENT}.beforeId")
MONSTER_TYPE = text(f"{_EVENT}.monsterType")
BUILDING_TYPE = text(f"{_EVENT}.buildingType")


def events_of_types(*types: str) -> SilverTable:
    """Filter the events table to `types` before any shuffle. Projections must include `type`."""
    return replace(EVENTS, types=types)


def timestamped_participant_frames(*stats: str) -> SilverTable:
    """Project the participant frames table to `stats` and the parent frame's `timestamp`."""
    return PARTICIPANT_FRAMES.only(*stats, _FRAME_TIME)
