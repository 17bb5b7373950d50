"""Detect benchmark contamination in training documents by winnowing, using only Spark built-ins.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum of every w consecutive
k-gram hashes, so two texts that share k + w - 1 consecutive words also share a fingerprint.
Document fingerprints are joined to benchmark fingerprints; each match is expanded to its full
candidate windows, which are then verified by exact comparison.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm.steps import (
    split_by_bloom_filter,
    salted_lookup_join,
    checkpoint_and_count,
)
from matchlake.llm.tables import select_document_texts, read_table
from matchlake.operators.joins import BROADCAST_KEYS, salted_lookup

# A word is a run of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())

# A `pick` is a selected hash with its block offset in the low bits, so ties go to the leftmost.
_POSITION_MASK = 2**12 - 1
_BLOCK_WINDOWS = 8
_POSITION = f"block + int(pick & {_POSITION_MASK})"
_FINGERPRINT = f"pick & ~{_POSITION_MASK}L AS fingerprint"


@dataclass(frozen=True)
class Winnowing:
    """Select the minimum hash of every `choices` consecutive k-grams of `gram` words."""

    gram: int
    choices: int

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return one row per `block` of windows over `words`, with their minimum hashes in `picks`.

        `picks` is in window order. Blocks have a fixed size so that hashing uses codegen;
        higher-order functions over a whole text would be interpreted. Windows in the last block
        may extend past the end of `words`.
        """
        n_grams = _BLOCK_WINDOWS + self.choices - 1
        last_start_sql = f"greatest(size(words) - {self.gram + self.choices - 1}, 0)"
        word_hashes = [
            F.xxhash64(F.get("words", F.col("block") + n))
            for n in range(n_grams + self.gram - 1)
        ]
        gram_hashes = [
            F.xxhash64(*_elements("hashes", n, self.gram))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(n)
            for n in range(n_grams)
        ]
        hash_windows = [
            _elements("grams", n, self.choices) for n in range(_BLOCK_WINDOWS)
        ]
        min_hashes = [
            F.least(*hashes) if self.choices > 1 else hashes[0]
            for hashes in hash_windows
        ]
        return (
            rows.withColumn(
                "block",
                F.expr(f"explode(sequence(0, {last_start_sql}, {_BLOCK_WINDOWS}))"),
            )
            .withColumn("hashes", F.array(*word_hashes))
            .withColumn("grams", F.array(*gram_hashes))
            .withColumn("picks", F.array(*min_hashes))
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 5
) -> DataFrame:
    """Return doc_id, n_words, sorted hit_words (0-based positions) and sorted item_ids per document.

    A window is `window` consecutive words of a `benchmark` item (item_id, text), or the whole item
    if it is shorter. Every word in an occurrence of a window is a hit; matching ignores ASCII case.
    Null and empty texts have no words, and long texts are not truncated. Duplicate items count
    once. Items with a null id produce hits but are not listed. An empty benchmark yields no hits.
    """
    if not 1 <= gram <= window <= _POSITION_MASK - _BLOCK_WINDOWS:
        raise ValueError(
            f"1 <= gram <= window <= {_POSITION_MASK - _BLOCK_WINDOWS} must hold"
        )
    texts = select_document_texts(docs, "string")
    items = (
        benchmark.select("item_id", _split_words().alias("words"))
        .selectExpr("*", f"least(size(words), {window}) AS length")
        .selectExpr("*", f"least(length, {gram}) AS gram")
    )
    schemes = _select_winnowing_schemes(items) or [Winnowing(gram, window - gram + 1)]
    windows, n_windows = checkpoint_and_count(
        reduce(DataFrame.union, (_benchmark_windows(items, s) for s in schemes))
    )
    fingerprints = reduce(DataFrame.union, (_fingerprints(texts, s) for s in schemes))
    hits = _aggregate_matches(
        _candidate_matches(fingerprints, windows, n_windows, texts), windows
    )
    word_counts = texts.select(
        "doc_id", F.size(_split_words()).cast("long").alias("n_words")
    )
    return word_counts.join(hits, "doc_id", "left").withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise the matched words and benchmark items per document, using 10-word windows."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def _split_words() -> Column:
    """Split `text` into words, lowercasing ASCII letters.

    Separators are mapped to spaces first, as splitting on one literal character avoids regex.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    normalised = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(normalised, " "), "")


def _elements(array: str, start: int, count: int) -> list[Column]:
    return [F.get(array, n) for n in range(start, start + count)]


def _phrase_sql(start: str, length: str) -> str:
    """Build SQL that joins a range of words by index, as `slice` scans the whole array per call."""
    return f"concat_ws(' ', transform(sequence({start}, {start} + {length} - 1), n -> words[n]))"


def _select_winnowing_schemes(items: DataFrame) -> list[Winnowing]:
    """Return one scheme per k-gram size, sized to detect the shortest item that uses it."""
    min_lengths = items.groupBy("gram").agg(F.min("length")).collect()
    return [
        Winnowing(gram, length - gram + 1)
        for gram, length in sorted(min_lengths)
        if gram
    ]


def _benchmark_windows(items: DataFrame, scheme: Winnowing) -> DataFrame:
    """Return each window with a fingerprint shared by all its occurrences, at word offset `lead`."""
    blocks = scheme.apply(items.filter(F.col("gram") == scheme.gram))
    in_bounds_picks_sql = (
        "slice(picks, 1, greatest(size(words) - length - block + 1, 0))"
    )
    return blocks.selectExpr(
        "*", f"posexplode({in_bounds_picks_sql}) AS (shift, pick)"
    ).selectExpr(
        "item_id",
        "length",
        f"{_phrase_sql('block + shift', 'length')} AS phrase",
        _FINGERPRINT,
        f"{_POSITION} - (block + shift) AS lead",
    )


def _fingerprints(texts: DataFrame, scheme: Winnowing) -> DataFrame:
    blocks = scheme.apply(texts.select("doc_id", _split_words().alias("words")))
    selected_hashes = blocks.selectExpr(
        "doc_id", "block", "explode(array_distinct(picks)) AS pick"
    )
    return selected_hashes.selectExpr(
        "doc_id", f"{_POSITION} AS position", _FINGERPRINT
    )


def _candidate_matches(
    fingerprints: DataFrame, windows: DataFrame, n_windows: int, texts: DataFrame
) -> DataFrame:
    """Return (doc_id, start, length, phrase) for each candidate window with a fingerprint match.

    Windows are first deduplicated by (fingerprint, lead, length), so a phrase shared by many
    items does not cause join fan-out.
    """
    spans_by_fingerprint = windows.groupBy("fingerprint").agg(
        F.expr("collect_set(struct(lead, length)) shapes")
    )
    if n_windows <= BROADCAST_KEYS:
        hits = fingerprints.join(F.broadcast(spans_by_fingerprint), "fingerprint")
    else:
        hits = salted_lookup(
            fingerprints, spans_by_fingerprint, ["fingerprint"], "doc_id", "inner"
        )
    candidate_spans, _ = checkpoint_and_count(
        hits.selectExpr("doc_id", "position", "inline(shapes)")
        .filter("position >= lead")
        .selectExpr("doc_id", "struct(position - lead AS start, length) AS place")
    )
    spans_by_doc = candidate_spans.groupBy("doc_id").agg(
        F.collect_set("place").alias("places")
    )
    phrases_sql = (
        "transform(filter(places, p -> p.start + p.length <= size(words)), p -> struct("
        f"p.start AS start, p.length AS length, {_phrase_sql('p.start', 'p.length')} AS phrase))"
    )
    candidate_docs, _ = split_by_bloom_filter(texts, candidate_spans)
    candidates = (
        candidate_docs.join(spans_by_doc, "doc_id")
        .select("doc_id", "places", _split_words().alias("words"))
        .selectExpr("doc_id", f"inline({phrases_sql})")
    )
    return checkpoint_and_count(candidates)[0]


def _aggregate_matches(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    items_by_phrase = windows.groupBy("phrase").agg(
        F.collect_set("item_id").alias("item_ids")
    )
    verified_matches = salted_lookup_join(
        candidates, items_by_phrase, ["phrase"], "doc_id"
    ).selectExpr(
        "doc_id", "sequence(start, start + length - 1) AS hit_words", "item_ids"
    )
    return verified_matches.groupBy("doc_id").agg(
        *(
            F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
            for name in ("hit_words", "item_ids")
        )
    )
