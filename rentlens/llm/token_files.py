"""Write and read a corpus as a single Simple-8b encoded stream of token ids.

The stream is split into shards, one per task, and each shard into segments of whole documents. The
output folder holds two Parquet tables, so that Spark commits them safely on any file system:

    segments   shard, offset (token offset in the shard), n_ids, doc_ids, lengths (token count per
               document), packed (`simple8b`-encoded ids; stored uncompressed)
    shards     shard, shard_start (token offset in the stream); written last
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from rentlens.llm import simple8b
from rentlens.llm.arrays import sizes_to_offsets
from rentlens.llm.corpus import select_texts_with_id, limit_arrow_batch_size
from rentlens.llm.tokenizing import TextEncoder
from rentlens.llm.words import chunk_slices

SHARD_BYTES = 64 << 20
SEGMENT_BYTES = 4 << 20

_SEGMENT_SCHEMA = "shard long, offset long, n_ids long, doc_ids array<long>, lengths array<long>, packed binary"
# Rows are megabytes in size, so the writer must check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 8 << 20,
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    special_as_text: bool = False,
    shard_bytes: int = SHARD_BYTES,
    order: str = "doc_id",
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids by ascending `order` (bigint).

    `folder` must be new, and `tokenizer_file` is read on the driver. A shard covers about
    `shard_bytes` of text, or less to keep all cores busy. Null or empty text yields only the end id.
    Rows with a duplicate `doc_id` are all written, and rows with a null `doc_id` are dropped. Nulls
    in `order` sort first, and ties are broken by `doc_id` and then by text.
    """
    spark = docs.sparkSession
    texts = select_texts_with_id(docs, col(order).cast("long").alias("place"))
    limit_arrow_batch_size(spark)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    total_bytes = (
        texts.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 1)).first()[0] or 0
    )
    n_shards = max(
        math.ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    partitioned_texts = texts.repartitionByRange(n_shards, "place", "doc_id")
    sorted_texts = partitioned_texts.sortWithinPartitions("place", "doc_id", "text")
    segments = sorted_texts.mapInArrow(
        partial(_pack, definition, special_as_text, end_id), _SEGMENT_SCHEMA
    )
    segments.write.options(**_PARQUET_OPTIONS).parquet(f"{folder}/segments")

    shard_sizes = (
        _read_segments(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_ids").alias("n_ids"))
    )
    # The unpartitioned window is safe: it only processes one row per write task.
    shard_start = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{folder}/shards"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (stream offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values, including the end id, readable by `numpy.frombuffer`.
    """
    segments = _read_segments_with_offsets(spark, folder).select(
        "start", "doc_ids", "lengths", "packed"
    )
    return segments.mapInArrow(
        _unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_window(
    spark: SparkSession, folder: str, start: int, length: int
) -> np.ndarray:
    """Read up to `length` ids from stream offset `start`, e.g. for one training sequence.

    Only overlapping segments are collected, and only the required blocks are decoded.
    """
    segments = _read_segments_with_offsets(spark, folder)
    overlapping = segments.where(
        f"start < {start + length} AND start + n_ids > {start}"
    )
    parts = [
        simple8b.decode(
            packed, max(start - segment_start, 0), start + length - segment_start
        )
        for segment_start, packed in sorted(
            overlapping.select("start", "packed").collect()
        )
    ]
    return np.concatenate([np.empty(0, np.uint32), *parts])


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{folder}/segments")


def _read_segments_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read segments with their `start` offsets. The broadcast is only two numbers per write task."""
    shards = spark.read.schema("shard long, shard_start long").parquet(
        f"{folder}/shards"
    )
    segments = _read_segments(spark, folder).join(broadcast(shards), "shard")
    return segments.withColumn("start", col("shard_start") + col("offset"))


def _pack(
    definition: str,
    special_as_text: bool,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = TextEncoder(definition, special_as_text)
    offset = 0
    for batch in batches:
        for chunk in chunk_slices(batch["text"], SEGMENT_BYTES):
            docs = batch[chunk]
            tokens = encoder.encode(docs["text"])
            ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
            segment = {
                "shard": TaskContext.get().partitionId(),
                "offset": offset,
                "n_ids": len(ids),
                "doc_ids": docs["doc_id"].to_numpy(),
                "lengths": tokens.sizes + 1,
                "packed": simple8b.encode(ids),
            }
            yield pa.RecordBatch.from_pylist([segment])
            offset += len(ids)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, packed in zip(*batch.columns, strict=True):
            ids = simple8b.decode(packed.as_buffer()).astype("<u4", copy=False)
            offsets = sizes_to_offsets(lengths.values.to_numpy())
            buffers = [None, pa.py_buffer(offsets * ids.itemsize), pa.py_buffer(ids)]
            ids_per_doc = pa.Array.from_buffers(
                pa.large_binary(), len(offsets) - 1, buffers
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": ids_per_doc.cast(pa.binary()),
                }
            )
