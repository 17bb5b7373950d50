"""Near-duplicate document detection using bottom-k MinHash sketches.

Every shingle is hashed with a single hash function, and each document keeps its k smallest hashes.
An inverted index on those hashes finds overlapping documents. Each candidate pair's Jaccard
similarity is estimated from its union sketch, and passing pairs are verified on exact shingle sets.

Posting lists are never expanded into all pairs. Members are first compared only with the list's
leader (minimum doc_id), which connects a near-duplicate group of any size in linear time. A second
pass compares only members still in different components, in tiles of bounded size. A parity bitmap
filter (Sandes, Teodoro and Melo, 2020) prunes most near misses to avoid shuffling their texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.stars import contract_to_stars
from matchlake.llm.steps import (
    Batches,
    Columns,
    map_batches,
    split_by_bloom_filter,
    salted_lookup_join,
    checkpoint_and_count,
    with_group_aggregates,
)
from matchlake.llm.tables import select_document_texts, read_table

_TILE_KEYS = ["leader", "low_block", "high_block"]
_PADDING = np.iinfo(np.int64).max
_PARITY_BITS = 8192
_SKETCH_SCHEMA = "doc_id long, n_shingles long, sketch array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sizing parameters for near-duplicate detection.

    `miss_rate` bounds the sketch false negative rate for a pair exactly at the threshold; the rate
    drops quickly at higher similarity. `block_rows` controls task size and does not affect results.
    """

    shingle_words: int = 5
    percent: int = 75
    sketch_size: int = 64
    miss_rate: float = 1e-6
    block_rows: int = 256

    @property
    def least_shared(self) -> int:
        """Minimum number of hashes in a full union sketch that a candidate pair must share."""
        size = self.sketch_size
        threshold = Fraction(self.percent, 100)
        binomial_pmf = (
            comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size)
        )
        return max(
            1,
            sum(tail_prob <= self.miss_rate for tail_prob in accumulate(binomial_pmf)),
        )

    def most_unshared(self, total_shingles: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size for a matching pair with `total_shingles`."""
        return total_shingles * (100 - self.percent) // (100 + self.percent)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns doc_id, n_shingles, component_id (the component's minimum doc_id) and kept per document.

    Text is split on ASCII whitespace and only A-Z is lowercased. A text shorter than one shingle
    counts as a single shingle. Null or blank texts have no shingles and never match, even each
    other. Texts are never truncated, and empty input produces an empty result.
    """
    texts = select_document_texts(docs)
    sketches, _ = checkpoint_and_count(
        _compute_sketches(texts, similarity, "digest", _digest)
    )
    deduplicated, _ = checkpoint_and_count(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), F.any_value("sketch").alias("sketch"))
    )
    components = _connected_components(deduplicated.drop("digest"), texts, similarity)
    component_by_digest = deduplicated.join(components, "doc_id", "left").selectExpr(
        "digest", "coalesce(component_id, doc_id) AS component_id"
    )
    return (
        salted_lookup_join(
            sketches.drop("sketch"), component_by_digest, ["digest"], "doc_id", "left"
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )
        .withColumn("kept", F.expr("doc_id = component_id"))
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (5-word shingles, Jaccard threshold 0.75)."""
    return find_near_duplicates(read_table(spark, sf_dir, "documents"))


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, summary_col: str, summary: Callable
) -> DataFrame:
    """Compute each text's sketch and store the `summary` of all its shingle hashes in `summary_col`."""
    schema = f"{_SKETCH_SCHEMA}, {summary_col} binary"
    return map_batches(
        texts, _sketch_batches, schema, similarity=similarity, summary=summary
    )


def _connected_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return (component_id, doc_id) for each document connected to a smaller doc_id."""
    groups, _ = checkpoint_and_count(_candidate_groups(sketches, similarity))
    candidate_texts, _ = split_by_bloom_filter(texts, groups)
    texts, _ = checkpoint_and_count(candidate_texts.join(groups, "doc_id", "left_semi"))
    members, _ = checkpoint_and_count(
        _compute_sketches(texts, similarity, "parity", parity).join(groups, "doc_id")
    )

    with_leader_probes = members.selectExpr(
        "*", "doc_id AS component_id", "doc_id = leader AS is_probe"
    )
    edges, _ = checkpoint_and_count(
        _verify_pairs(
            _candidate_pairs(with_leader_probes, similarity), texts, similarity
        )
    )
    star_edges = contract_to_stars(edges)
    components = star_edges.toDF("component_id", "doc_id")
    unresolved, _ = checkpoint_and_count(
        _unresolved_members(members.filter("doc_id != leader"), components)
    )
    new_edges, n_new_edges = checkpoint_and_count(
        _verify_pairs(_candidate_pairs(unresolved, similarity), texts, similarity)
    )
    return (
        contract_to_stars(star_edges.union(new_edges)).toDF(*components.columns)
        if n_new_edges
        else components
    )


def _candidate_groups(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (leader, doc_id) for posting list members, where leader is the list's minimum doc_id.

    Uses prefix filtering: sketches with enough overlap must share one of their rarest hashes, so
    only those are indexed. A line common to many unrelated documents thus creates no posting list.
    """
    hashes = sketches.selectExpr(
        "doc_id", "size(sketch) AS retained", "explode(sketch) AS value"
    )
    shared_hashes = with_group_aggregates(
        hashes, ["value"], "doc_id", "count(*) AS uses", having="uses > 1"
    )
    min_overlap = (
        f"int(ceil(retained * {similarity.least_shared} / {similarity.sketch_size}))"
    )
    postings = (
        shared_hashes.groupBy("doc_id", "retained")
        .agg(F.expr("sort_array(collect_list(struct(uses, value))).value AS rarest"))
        .filter(f"size(rarest) >= {min_overlap}")
        .selectExpr(
            "doc_id",
            f"explode(slice(rarest, 1, size(rarest) - {min_overlap} + 1)) AS value",
        )
    )
    agg_exprs = ["min(doc_id) AS leader", "count(*) AS listed"]
    with_leaders = with_group_aggregates(
        postings, ["value"], "doc_id", *agg_exprs, having="listed > 1"
    )
    return with_leaders.select("leader", "doc_id").distinct()


def _unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of candidate groups that span multiple components.

    Members outside their group's largest component are marked as probes.
    """
    labelled = members.join(components, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    largest_components = (
        labelled.groupBy("leader", "component_id")
        .agg(F.count("*").alias("size"))
        .groupBy("leader")
        .agg(
            F.expr("max(struct(size, component_id)) AS largest"),
            F.count("*").alias("spanned"),
        )
        .filter("spanned > 1")
    )
    return salted_lookup_join(
        labelled, largest_components, ["leader"], "doc_id"
    ).selectExpr(*labelled.columns, "component_id != largest.component_id AS is_probe")


def _candidate_pairs(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (low, high) id pairs matching each probe to group members with a similar sketch.

    Probes are hashed into the first blocks and non-probes into the rest. Each tile pairs a probe
    block with itself or with a later block.
    """
    with_block_counts = with_group_aggregates(
        members,
        ["leader"],
        "doc_id",
        f"ceil(count_if(is_probe) / {similarity.block_rows}) AS probe_blocks",
        f"ceil(count_if(NOT is_probe) / {similarity.block_rows}) AS other_blocks",
    )
    tiles = with_block_counts.selectExpr(
        *members.columns,
        "if(is_probe, pmod(hash(doc_id), probe_blocks),"
        " probe_blocks + pmod(hash(doc_id), other_blocks)) AS block",
        "explode(sequence(0, probe_blocks + if(is_probe, other_blocks, 0) - 1)) AS facing",
    ).selectExpr(
        "*",
        "least(block, facing) AS low_block",
        "greatest(block, facing) AS high_block",
    )
    sorted_tiles = tiles.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    pairs = map_batches(
        sorted_tiles, _screen_tiles, "low long, high long", similarity=similarity
    )
    return checkpoint_and_count(pairs.distinct())[0]


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    for join_key, salt_col in (("low", "high"), ("high", "low")):
        pairs = salted_lookup_join(
            pairs, texts.toDF(join_key, f"{join_key}_text"), [join_key], salt_col
        )
    return map_batches(
        pairs, _verify_batches, "low long, high long", similarity=similarity
    )


def _sketch_batches(
    batches: Batches, similarity: SimilarityConfig, summary: Callable
) -> Columns:
    for batch in arrays.rebatch_by_text_size(batches):
        data, bounds = arrays.text_bytes(batch["text"])
        words = arrays.find_words(arrays.is_non_whitespace(data), bounds)
        word_hashes = arrays.range_hashes(
            arrays.lower_ascii(data), words.starts, words.ends
        )
        n_words = np.diff(words.bounds)
        shingle_widths = np.clip(n_words, 1, similarity.shingle_words)
        shingle_counts = n_words - shingle_widths + 1
        starts = arrays.concat_ranges(words.bounds[:-1], shingle_counts)
        hashes = arrays.range_hashes(
            word_hashes, starts, starts + np.repeat(shingle_widths, shingle_counts)
        )
        hash_sets = [
            arrays.distinct_counts(hashes[start:end].view(np.int64))[0]
            for start, end in pairwise(arrays.bounds_of(shingle_counts))
        ]
        yield (
            batch["doc_id"],
            [len(doc_hashes) for doc_hashes in hash_sets],
            [doc_hashes[: similarity.sketch_size] for doc_hashes in hash_sets],
            [summary(doc_hashes) for doc_hashes in hash_sets],
        )


def _digest(hashes: np.ndarray) -> bytes:
    return hashlib.blake2b(hashes, digest_size=16).digest()


def parity(hashes: np.ndarray) -> bytes:
    """Build a parity bitmap in which each hash toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their hash sets.
    """
    return np.packbits(
        np.bincount(hashes % _PARITY_BITS, minlength=_PARITY_BITS) % 2 > 0
    ).tobytes()


def _screen_tiles(batches: Batches, similarity: SimilarityConfig) -> Columns:
    min_jaccard = similarity.least_shared / similarity.sketch_size
    for batch in arrays.rebatch_by_group(
        batches, _TILE_KEYS, 16 * similarity.block_rows
    ):
        columns = [*_TILE_KEYS, "block", "doc_id", "component_id", "n_shingles"]
        leader, low_block, high_block, block, ids, component, n_shingles = (
            arrays.column_to_numpy(batch, c) for c in columns
        )
        sketches = _pad_sketches(batch["sketch"], similarity.sketch_size)
        bitmaps = (
            arrays.text_bytes(batch["parity"])[0]
            .view(np.uint64)
            .reshape(len(batch), -1)
        )
        pairs = [np.empty((2, 0), np.int64)]
        for start, end in pairwise(arrays.run_bounds(leader, low_block, high_block)):
            rows = np.arange(start, end)
            high_rows = rows[block[rows] == high_block[start]]
            for probe in rows[block[rows] == low_block[start]]:
                candidates = (
                    high_rows[high_rows > probe]
                    if low_block[start] == high_block[start]
                    else high_rows
                )
                candidates = candidates[component[candidates] != component[probe]]
                hamming_dists = np.bitwise_count(
                    bitmaps[candidates] ^ bitmaps[probe]
                ).sum(1, np.int64)
                min_diff = np.maximum(
                    hamming_dists, np.abs(n_shingles[candidates] - n_shingles[probe])
                )
                candidates = candidates[
                    min_diff
                    <= similarity.most_unshared(
                        n_shingles[candidates] + n_shingles[probe]
                    )
                ]
                similar_ids = ids[
                    candidates[
                        estimate_jaccard(sketches[probe], sketches[candidates])
                        >= min_jaccard
                    ]
                ]
                pairs.append(
                    [
                        np.minimum(similar_ids, ids[probe]),
                        np.maximum(similar_ids, ids[probe]),
                    ]
                )
        yield np.concatenate(pairs, axis=1)


def estimate_jaccard(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity as the fraction of the union's k smallest hashes in both sketches."""
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, other_sketches.shape), other_sketches]),
        axis=1,
    )
    in_both = np.zeros(merged.shape, bool)
    in_both[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_bottom_k = (np.cumsum(~in_both, axis=1) <= len(sketch)) & (merged != _PADDING)
    return (in_bottom_k & in_both).sum(axis=1) / (in_bottom_k & ~in_both).sum(axis=1)


def _pad_sketches(sketches: pa.ListArray, width: int) -> np.ndarray:
    matrix = np.full((len(sketches), width), _PADDING)
    value_mask = np.arange(width) < sketches.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = sketches.flatten().to_numpy()
    return matrix


def _verify_batches(batches: Batches, similarity: SimilarityConfig) -> Columns:
    def extract_shingles(text: pa.BinaryScalar) -> set[tuple[bytes, ...]]:
        words = text.as_py().lower().split()
        return set(
            zip(*(words[i:] for i in range(min(len(words), similarity.shingle_words))))
        )

    def is_near_duplicate(left: set, right: set) -> bool:
        n_shared = len(left & right)
        return 100 * n_shared >= similarity.percent * (
            len(left) + len(right) - n_shared
        )

    for batch in batches:
        is_match = map(
            is_near_duplicate,
            map(extract_shingles, batch["low_text"]),
            map(extract_shingles, batch["high_text"]),
        )
        yield batch.select(["low", "high"]).filter(
            pa.array(is_match, pa.bool_())
        ).columns
