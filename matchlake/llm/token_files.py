"""Read and write a corpus as shards of bit-packed token ids.

The output directory contains `shards/`, with one file per doc_id range (see `token_shard`), and
`manifest/`, a Parquet table listing those files. Each task attempt writes to a unique file name and
Spark commits the manifest, so orphaned files from lost executors are never listed.
"""

from __future__ import annotations

import uuid
from itertools import chain

from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from matchlake.llm import arrays
from matchlake.llm.steps import Batches, Columns, map_batches
from matchlake.llm.tables import select_document_texts, read_table
from matchlake.llm.token_shard import BLOCK_IDS, TokenShard, write_shard
from matchlake.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    SLICE_BYTES,
    CachingEncoder,
    TokenizerConfig,
    to_token_id_column,
)
from matchlake.sources.location import Location, create_scratch_location

_MANIFEST_SCHEMA = "file string, first_doc_id long, n_docs long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    tokenizer_config: TokenizerConfig,
    output_dir: str,
    block_ids: int = BLOCK_IDS,
) -> None:
    """Tokenize every text and write the token ids in ascending doc_id order.

    `output_dir` must be a new directory on shared storage. Null or empty text is encoded as just the
    end token, long texts are never truncated, and an empty input produces an empty manifest. At most
    one shard is written per shuffle partition.
    """
    spark = docs.sparkSession
    shards = Location(spark, output_dir) / "shards"
    shards.make_folder()
    sorted_texts = (
        select_document_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    options = {"encoder": tokenizer_config.broadcast(spark), "shards": shards.qualified}
    manifest = map_batches(
        sorted_texts, _write_partition, _MANIFEST_SCHEMA, block_ids=block_ids, **options
    )
    manifest.write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per document: doc_id, start (global token offset) and ids (see `to_token_id_column`)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    shard_offsets = manifest.selectExpr(
        "file", "sum(n_tokens) OVER (ORDER BY first_doc_id) - n_tokens AS start"
    ).repartition(max(1, manifest.count()))
    shards = (Location(spark, input_dir) / "shards").qualified
    return map_batches(
        shard_offsets,
        _read_shards,
        "doc_id long, start long, ids binary",
        shards=shards,
    )


def token_file_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents as byte-level BPE ids, read them back, and report offsets, counts and checksums."""
    scratch_dir = create_scratch_location(spark).uri
    tokenizer_config = TokenizerConfig.named("byte_bpe_50k.json", end_id=0)
    write_token_files(
        read_table(spark, sf_dir, "documents"), tokenizer_config, scratch_dir
    )
    return read_token_files(spark, scratch_dir).selectExpr(
        "doc_id",
        "start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def _write_partition(
    batches: Batches, encoder: Broadcast[CachingEncoder], shards: str, block_ids: int
) -> Columns:
    slices = arrays.rebatch_by_text_size(batches, SLICE_BYTES)
    first_batch = next(slices, None)
    if first_batch is None:
        return
    encoded = (
        (
            arrays.column_to_numpy(batch, "doc_id").copy(),
            *encoder.value.encode(batch["text"]),
        )
        for batch in chain([first_batch], slices)
    )
    first_doc_id = first_batch["doc_id"][0].as_py()
    file_name = f"from-{first_doc_id}-{uuid.uuid4().hex}.ids"
    fs, path = FileSystem.from_uri(f"{shards}/{file_name}")
    with fs.open_output_stream(path) as file:
        n_docs, n_tokens = write_shard(file, encoded, encoder.value.id_bits, block_ids)
    yield [file_name], [first_doc_id], [n_docs], [n_tokens]


def _read_shards(batches: Batches, shards: str) -> Columns:
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        fs, path = FileSystem.from_uri(f"{shards}/{shard['file']}")
        with fs.open_input_file(path) as file:
            for doc_ids, token_ids, bounds in TokenShard(file).blocks():
                yield doc_ids, shard["start"] + bounds[:-1], to_token_id_column(
                    token_ids, bounds - bounds[0]
                )
