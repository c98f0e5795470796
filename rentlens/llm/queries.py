"""Run the corpus operators with production settings on a folder of tables.

The folder holds `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark`
(item_id, text) and `embeddings` (vec_id, label, embedding), each as ``<table>.parquet``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from rentlens.llm.corpus import read_documents, read_table
from rentlens.llm.decontamination import compute_contamination
from rentlens.llm.embedding_dedup import near_duplicate_vectors
from rentlens.llm.jaccard_join import near_duplicate_groups
from rentlens.llm.line_dedup import remove_repeated_lines
from rentlens.llm.mixing import mix_sources, assign_cyclic_weights
from rentlens.llm.pii import PiiTagger
from rentlens.llm.pii_patterns import PATTERN_KINDS
from rentlens.llm.quality import QualityClassifier
from rentlens.llm.token_files import read_tokens, write_tokens
from rentlens.llm.toxicity import ToxicityClassifier
from rentlens.workspace import resolve_output_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII pattern matches as counts by kind and a digest, plus all `spans`."""
    docs = read_documents(spark, folder)
    tagged = docs.select("doc_id", PiiTagger.train(docs).spans().alias("found"))
    pattern_spans = F.filter("found", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return size(F.filter(pattern_spans, lambda span: span.kind == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return tagged.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PATTERN_KINDS),
        sha2(serialize_spans(pattern_spans), 256).alias("base_sha256"),
        serialize_spans(col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain at least 80% of the five-word shingles of any benchmark item."""
    return compute_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the three-line sequences that occur earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, folder))


def token_stream(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents as packed token ids; see `export_tokens`."""
    return export_tokens(read_table(spark, folder, "documents"), output)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality; a third are `held_out` from training."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(1, of=3)
    labels = read_labels(spark, folder, "quality").where(~held_out)
    return _predict_held_out(
        docs, held_out, QualityClassifier.train(docs, labels).score(), 0.5
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic; a quarter are `held_out` from training."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(2, of=4)
    labels = read_labels(spark, folder, "toxic").where(~held_out)
    return _predict_held_out(
        docs, held_out, ToxicityClassifier.train(docs, labels).score(), 0.3
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 over four-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder), width=4, threshold=0.85)


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group near-duplicate vectors within each label at a cosine threshold of 0.98."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), threshold=0.98
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized source mix of up to three epochs."""
    docs = read_documents(spark, folder)
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).usage()


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read one column of the `labels` table as (`doc_id`, `label`) for classifier training."""
    return read_table(spark, folder, "labels").select(
        "doc_id", col(column).alias("label")
    )


def export_tokens(
    docs: DataFrame, output: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write `docs` as token ids, and read back each document's offset, length and checksum.

    `output` defaults to a new folder under `spark.checkpoint.dir`, and `tokenizer_folder` to the
    environment variable ``TOKENIZER_DIR``.
    """
    output = resolve_output_folder(docs.sparkSession, output)
    tokenizer_file = Path(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output, tokenizer_file, END_ID)
    tokens = read_tokens(docs.sparkSession, output)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
