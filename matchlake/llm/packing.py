"""Pack documents into fixed-length training sequences, splitting only oversized documents."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.llm import arrays
from matchlake.llm.best_fit import pack_best_fit
from matchlake.llm.steps import Batches, Columns, map_batches, checkpoint_and_count
from matchlake.llm.tables import select_document_texts, read_table
from matchlake.llm.tokenizing import (
    SLICE_BYTES,
    CachingEncoder,
    TokenizerConfig,
    to_token_id_column,
)

SEQUENCE_TOKENS = 4096
_PIECE_KEYS = ["doc_id", "piece"]


def pack_documents(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset,
    plus ids if `with_ids` is set.

    Only documents longer than `capacity` are split, into full-size pieces and a remainder. Null
    or empty text encodes to just the EOS token. Length ties are broken by doc_id, and empty input
    produces an empty result.
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    encoder = tokenizer_config.broadcast(docs.sparkSession)
    pieces = map_batches(
        select_document_texts(docs),
        _tokenize_and_split,
        schema,
        encoder=encoder,
        capacity=capacity,
    )
    metadata_cols = [*_PIECE_KEYS, "start", "length", "ids_crc32"]
    payload_cols = ["ids"] if with_ids else []
    pieces, _ = checkpoint_and_count(
        pieces.withColumn("ids_crc32", F.crc32("ids")).select(
            *metadata_cols, *payload_cols
        )
    )
    packed = pieces.join(pack_best_fit(pieces, _PIECE_KEYS, capacity), _PIECE_KEYS)
    return packed.select(*metadata_cols, "sequence_id", "offset", *payload_cols)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence_id with its concatenated token ids and its pieces' doc_ids and offsets."""
    sorted_pieces = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def word_level_layout(docs: DataFrame) -> DataFrame:
    """Compute the packing layout for 4096-token sequences using word-level BPE with EOS id 1."""
    return pack_documents(
        docs, TokenizerConfig.named("word_bpe_49k.json", end_id=1), with_ids=False
    )


def packed_sequence_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the best-fit sequence packing layout for the documents table."""
    return word_level_layout(read_table(spark, sf_dir, "documents"))


def _tokenize_and_split(
    batches: Batches, encoder: Broadcast[CachingEncoder], capacity: int
) -> Columns:
    for batch in arrays.rebatch_by_text_size(batches, SLICE_BYTES):
        token_ids, doc_bounds = encoder.value.encode(batch["text"])
        piece_bounds = arrays.bounds_of(-(-np.diff(doc_bounds) // capacity))
        doc_idx = arrays.segment_ids(piece_bounds)
        piece_idx = np.arange(len(doc_idx)) - piece_bounds[doc_idx]
        token_offsets = np.append(
            doc_bounds[doc_idx] + piece_idx * capacity, doc_bounds[-1]
        )
        doc_ids = batch["doc_id"].take(doc_idx)
        yield doc_ids, piece_idx, piece_idx * capacity, np.diff(
            token_offsets
        ), to_token_id_column(token_ids, token_offsets)
