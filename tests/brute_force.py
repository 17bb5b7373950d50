"""Plain Python reference helpers that read raw documents, for results SQL cannot express."""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator

import pyarrow.parquet as pq


def iter_valid_documents(folder: str, table: str) -> Iterator[object]:
    """Yield parsed documents in ingestion order, skipping malformed JSON."""
    rows = pq.read_table(f"{folder}/{table}.parquet").sort_by("ingested_at")
    for raw_json in rows["raw_json"].to_pylist():
        try:
            yield json.loads(raw_json)
        except ValueError:
            continue


def iter_match_infos(folder: str) -> Iterator[tuple[str, dict]]:
    for document in iter_valid_documents(folder, "match_details_raw"):
        if (
            isinstance(document, dict)
            and document.get("metadata", {}).get("matchId") is not None
        ):
            yield document["metadata"]["matchId"], document.get("info", {})


def get_deduplicated_participants(folder: str) -> dict[tuple[str, int], dict]:
    """Return the earliest participant record for each match ID and participant ID."""
    participants = {}
    for match_id, info in iter_match_infos(folder):
        for participant in info.get("participants") or []:
            if (
                isinstance(participant, dict)
                and type(participant.get("participantId")) is int
            ):
                participants.setdefault(
                    (match_id, participant["participantId"]), participant
                )
    return participants


def get_patches_by_match(folder: str) -> dict[str, str]:
    patches = {}
    for match_id, info in iter_match_infos(folder):
        version = info.get("gameVersion")
        patch = "UNKNOWN" if version is None else ".".join(version.split(".")[:2])
        patches.setdefault(match_id, patch)
    return patches


def get_json_type(value: object) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }
    return type_names.get(type(value), "number")


def build_adjacency_sets(memberships: Iterable[tuple]) -> dict[str, set]:
    """Map each node to the nodes it shares a group with, given (group, node) pairs."""
    groups = defaultdict(set)
    neighbours = defaultdict(set)
    for group, node in memberships:
        groups[group].add(node)
    for nodes in groups.values():
        for node in nodes:
            neighbours[node] |= nodes
    return neighbours


def compute_bfs_depths(neighbours: dict[str, set], sources: set) -> dict[str, int]:
    depths, frontier = {}, sources
    while frontier:
        depths |= dict.fromkeys(frontier, max(depths.values(), default=-1) + 1)
        frontier = {
            neighbour for node in frontier for neighbour in neighbours[node]
        } - depths.keys()
    return depths
