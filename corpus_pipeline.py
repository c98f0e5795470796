"""From raw documents to packed token ids: filter, deduplicate, decontaminate, mix and encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. `doc_id` is the document key: the second
stage drops rows with a null `doc_id` and deduplicates on it. Null text is treated as empty, a null
source is treated as a separate source, and empty input produces empty output.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from rentlens.files import Folder
from rentlens.llm.corpus import read_documents, read_table
from rentlens.llm.decontamination import drop_contaminated
from rentlens.llm.jaccard_join import drop_near_duplicates
from rentlens.llm.mixing import mix_sources, assign_cyclic_weights
from rentlens.llm.quality import QualityClassifier
from rentlens.llm.queries import SOURCE_WEIGHTS, export_tokens, read_labels
from rentlens.session import build_session
from rentlens.workspace import resolve_output_folder, short_lived_scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on `labels.quality`; a no-op without labels."""
    return QualityClassifier.train(
        docs, read_labels(spark, sf_dir, "quality")
    ).keep_good(docs)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest `doc_id` per near-duplicate cluster (5-word shingles, Jaccard 0.8)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning each zero to three times."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).take(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token ids and return their stream positions."""
    return export_tokens(docs, output)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_originals),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_ids", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's result.

    Each result is written to ``<output>/<stage>`` and read back by the next stage; token ids
    go to ``<output>/stream``. `output` defaults to a new folder under `spark.checkpoint.dir`.
    """
    output = Folder(spark, resolve_output_folder(spark, output))
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_kwargs = {"output": f"{output.path}/stream"} if stage is encode else {}
        with short_lived_scratch():
            stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
                f"{output.path}/{name}"
            )
        docs = spark.read.parquet(f"{output.path}/{name}")
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), *sys.argv[1:])
