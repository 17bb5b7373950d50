"""Tokenization, the bit-packed token file format and sequence packing."""

import random
import tracemalloc
import zlib
from collections import defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer, pre_tokenizers

from matchlake.llm import tokenizing
from matchlake.llm.best_fit import pack_best_fit
from matchlake.llm.packing import (
    assemble_sequences,
    pack_documents,
    packed_sequence_layout,
)
from matchlake.llm.token_files import (
    read_token_files,
    token_file_round_trip,
    write_token_files,
)
from matchlake.llm.token_shard import TokenShard, pack_bits, unpack_bits, write_shard
from matchlake.llm.tokenizing import TOKEN_ID_DTYPE, CachingEncoder, TokenizerConfig
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    numbered,
    prose,
    load_sample_texts,
    untidy,
)


@pytest.fixture(scope="module")
def byte_level() -> TokenizerConfig:
    return TokenizerConfig.named("byte_bpe_50k.json", end_id=0)


@pytest.fixture(scope="module")
def word_level() -> TokenizerConfig:
    return TokenizerConfig.named("word_bpe_49k.json", end_id=1)


def get_reference_token_ids(
    config: TokenizerConfig, texts: dict
) -> dict[int, np.ndarray]:
    """Encode each full text directly with `tokenizers` and append the end id, in doc_id order."""
    ordered_texts = [texts[doc_id] or "" for doc_id in sorted(texts)]
    encoded = Tokenizer.from_file(config.path).encode_batch(
        ordered_texts, add_special_tokens=False
    )
    return dict(
        zip(
            sorted(texts),
            (np.array([*e.ids, config.end_id], TOKEN_ID_DTYPE) for e in encoded),
        )
    )


def validate_and_count_sequences(placements: list, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity; return the count."""
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def assert_matches_reference_tokenizer(tokenizer: Tokenizer) -> None:
    fragments = [*"aZé1.,!'\"<|> \n\t\r\x1c\x85  　́Σİ日🙂", "  ", "'s", "word"]
    fragments += ["<|endoftext|>", "<|startoftext|>", "—"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=n % 25)) for n in range(5000)]
    ids, offsets = CachingEncoder(tokenizer.to_str(), end_id=7).encode(pa.array(texts))
    expected = [
        [*e.ids, 7] for e in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_per_word_encoding_matches_full_text_encoding(byte_level, word_level):
    for config in (byte_level, word_level):
        assert_matches_reference_tokenizer(Tokenizer.from_file(config.path))


def test_encoder_caches_repeated_words(byte_level, word_level):
    for config in (byte_level, word_level):
        encoder = CachingEncoder(
            Path(config.path).read_text(encoding="utf-8"), config.end_id
        )
        encoder.encode(pa.array([" again" * 3]))
        assert b" again" in encoder._remembered


def test_encoder_memory_stays_bounded_when_caching_new_words(word_level):
    encoder = CachingEncoder(
        Path(word_level.path).read_text(encoding="utf-8"), word_level.end_id
    )
    encoder.encode(pa.array(["first words"]))
    texts = pa.array([" ".join(f"w{n}" for n in range(50_000))])
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert b" w49999" in encoder._remembered
    assert retained_bytes < 1 << 20


@pytest.mark.parametrize(
    ("bound", "size"),
    [("_REMEMBERED_CHUNKS", 300), ("_REMEMBERED_BYTES", 5000), ("_SLOT_BITS", 2)],
)
def test_encoder_handles_cache_overflow_and_collisions(
    word_level, monkeypatch, bound, size
):
    monkeypatch.setattr(tokenizing, bound, size)
    encoder = CachingEncoder(
        Path(word_level.path).read_text(encoding="utf-8"), word_level.end_id
    )
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            "xy" * 20_000,
            prose(0, 9000),
            *(prose(n, 90, 500) for n in range(30)),
        ]
    )
    for doc_id, expected in get_reference_token_ids(word_level, texts).items():
        assert (
            encoder.encode(pa.array([texts[doc_id] or ""]))[0].tolist()
            == expected.tolist()
        )


def test_encoder_falls_back_to_full_text_when_splitting_is_unsupported(byte_level):
    tokenizer = Tokenizer.from_file(byte_level.path)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert_matches_reference_tokenizer(tokenizer)


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_dense_and_little_endian(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 21).astype(TOKEN_ID_DTYPE)
    packed = pack_bits(ids, bits)
    assert packed == sum(int(n) << bits * i for i, n in enumerate(ids)).to_bytes(
        3 * bits, "little"
    )
    assert unpack_bits(packed, bits)[:21].tolist() == ids.tolist()


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([8], TOKEN_ID_DTYPE), 3)


def test_shard_supports_random_access_by_range_and_document():
    ids = np.arange(100, 160, dtype=TOKEN_ID_DTYPE)
    sink = pa.BufferOutputStream()
    batch = np.array([-4, 2, 9, 11]), ids, np.array([0, 1, 30, 37, 60])
    assert write_shard(sink, [batch], bits=9, block_ids=10) == (4, 60)
    content = sink.getvalue()
    shard = TokenShard(pa.BufferReader(content))
    assert shard.document(9).tolist() == ids[30:37].tolist()
    for start in range(61):
        for end in range(start, 61):
            assert shard.read(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(KeyError):
        shard.document(3)
    with pytest.raises(ValueError, match="complete"):
        TokenShard(pa.BufferReader(content[:-1]))


def test_token_file_round_trip_preserves_ids_and_order(spark, byte_level, tmp_path):
    texts = numbered(
        [
            *EDGE_CASE_TEXTS,
            *["same"] * 3,
            prose(0, 60_000),
            *map(prose, range(9), range(9)),
        ]
    )
    output_dir = tmp_path / "token files"
    write_token_files(
        untidy(documents(spark, texts)), byte_level, str(output_dir), block_ids=16
    )
    # Simulate a partial shard left by an executor that was lost mid-write.
    (output_dir / "shards" / "from-0-lost.ids").write_bytes(b"cut off")
    expected = get_reference_token_ids(byte_level, texts)
    starts = accumulate(map(len, expected.values()), initial=0)
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == [
        (doc_id, start, ids.tobytes())
        for (doc_id, ids), start in zip(expected.items(), starts)
    ]


def test_empty_table_produces_no_shards_or_sequences(spark, byte_level, tmp_path):
    write_token_files(documents(spark, {}), byte_level, str(tmp_path))
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
    assert not list(Path(tmp_path, "shards").iterdir())
    assert collect_sorted_rows(pack_documents(documents(spark, {}), byte_level)) == []


def test_token_file_round_trip_matches_reference_on_sample(spark, sample, byte_level):
    expected = get_reference_token_ids(byte_level, load_sample_texts(sample))
    starts = accumulate(map(len, expected.values()), initial=0)
    assert collect_sorted_rows(token_file_round_trip(spark, sample)) == [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(expected.items(), starts)
    ]


def pack_items(spark, lengths: list[int], capacity: int, **options) -> list:
    items_df = spark.createDataFrame(
        pa.table({"item": range(len(lengths)), "length": lengths})
    )
    return sorted(
        items_df.join(
            pack_best_fit(items_df, ["item"], capacity, **options), "item"
        ).collect()
    )


def test_best_fit_picks_tightest_gap_and_breaks_ties_by_rank(spark):
    placements = pack_items(spark, [60, 70, 80, 30, 30, 20], capacity=100)
    sequence_ids = [row.sequence_id for row in placements]
    assert sequence_ids[3:] == [sequence_ids[1], sequence_ids[0], sequence_ids[2]]
    assert validate_and_count_sequences(placements, 100) == 3


@pytest.mark.parametrize(
    "lengths", [[1] * 1000, [34] * 101, [100, 51, 50] * 30, [55] * 40 + [2] * 90]
)
def test_skewed_lengths_pack_as_tightly_as_sequential_best_fit(spark, lengths):
    placements = pack_items(spark, lengths, capacity=100, range_rows=16)
    assert [row.length for row in placements] == lengths
    assert validate_and_count_sequences(
        placements, 100
    ) == brute_force.count_best_fit_decreasing_sequences(lengths, 100)


def test_best_fit_rejects_item_exceeding_capacity(spark):
    with pytest.raises(PySparkException, match="between 1 and 10"):
        pack_items(spark, [11], capacity=10)


def test_packing_splits_only_documents_exceeding_capacity(spark, word_level):
    texts = numbered(
        [*EDGE_CASE_TEXTS, *("a " * n for n in (14, 15, 16, 31, 32)), prose(0, 3000)]
    )
    packed_df = pack_documents(untidy(documents(spark, texts)), word_level, capacity=16)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    chunks_by_doc = defaultdict(list)
    for row in sorted(packed_df.collect()):
        ids = np.frombuffer(sequences[row.sequence_id], TOKEN_ID_DTYPE)[
            row.offset : row.offset + row.length
        ]
        chunks_by_doc[row.doc_id].append((row.start, ids.tolist()))
    assert chunks_by_doc == {
        doc_id: [
            (start, ids[start : start + 16].tolist())
            for start in range(0, len(ids), 16)
        ]
        for doc_id, ids in get_reference_token_ids(word_level, texts).items()
    }


def test_sample_packs_within_one_sequence_of_sequential_best_fit(
    spark, sample, word_level
):
    placements = sorted(packed_sequence_layout(spark, sample).collect())
    assert [row[:5] for row in placements] == [
        (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk))
        for doc_id, ids in get_reference_token_ids(
            word_level, load_sample_texts(sample)
        ).items()
        for start in range(0, len(ids), 4096)
        for chunk in [ids[start : start + 4096]]
    ]
    sequential_count = brute_force.count_best_fit_decreasing_sequences(
        [row.length for row in placements], 4096
    )
    assert validate_and_count_sequences(placements, 4096) <= sequential_count + 1
