"""Shared helpers for reading, sampling and batch-processing documents."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    xxhash64,
)

from rentlens.llm.words import chunk_slices
from rentlens.operators.partitions import repartition_small_scan

BATCH_BYTES = 4 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table with enough partitions to use all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id` as a long, `text` as a string, and any `extra_cols`."""
    return docs.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_cols
    )


def select_texts_with_id(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text` and any `extra_cols`, dropping rows with a null `doc_id`."""
    return select_texts(docs, *extra_cols).where("doc_id IS NOT NULL")


def deduplicate_by_doc_id(docs: DataFrame, *order_by: Column | str) -> DataFrame:
    """Keep the first row per `doc_id` according to `order_by`, preserving all columns."""
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order_by))
    ranked = docs.select(struct("*").alias("row"), row_number.alias("place"))
    return ranked.where("place = 1").select("row.*")


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash; 64 bits would collide among the billions of rows of a large corpus."""
    high, low = (xxhash64(lit(seed), *columns) for seed in (1, 2))
    return struct(high.alias("high"), low.alias("low"))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at `BATCH_BYTES` unless the session already configures a limit.

    Several copies of a batch are held off-heap, by the JVM and by a Python worker that retains the
    memory between tasks. At Spark's default of 64 MB, this approaches a small executor's heap size.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text_col: Column | str
) -> Column:
    """Apply `func` to `text_col` in chunks as an Arrow UDF, treating nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(coalesce(text_col, lit("")))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Mapping], schema: str
) -> DataFrame:
    """Map each chunk of `df` to output columns with `func`; `df` must have a `text` column."""

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                yield pa.record_batch(func(batch[chunk]))

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply_in_chunks, schema)


def sample_texts(
    docs: DataFrame, candidates: DataFrame, limit: int, text_expr: Column | str = "text"
) -> DataFrame:
    """Sample up to `limit` distinct rows of `candidates` and join their `text` on `doc_id`.

    Sampling is hash-based and deterministic. Only the sampled texts are shuffled, after applying
    `text_expr` (for example, to reduce them to statistics). If a `doc_id` has several texts, the
    maximum value of `text_expr` is used.
    """
    distinct_rows = candidates.where("doc_id IS NOT NULL").distinct()
    sampled = distinct_rows.orderBy(xxhash64("doc_id"), *distinct_rows.columns).limit(
        limit
    )
    joined = select_texts(docs).join(broadcast(sampled), "doc_id")
    return joined.groupBy(*distinct_rows.columns).agg(F.max(text_expr).alias("text"))


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limit: int, text_expr: Column | str = "text"
) -> DataFrame:
    """Run `sample_texts` on `labels` (`doc_id`, `label`), ignoring labels other than 0 and 1."""
    typed_labels = labels.select(
        col("doc_id").cast("long"), col("label").cast("double")
    )
    return sample_texts(docs, typed_labels.where("label IN (0, 1)"), limit, text_expr)
