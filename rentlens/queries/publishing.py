"""Entry points that run the publishing jobs against a folder sink at ``<output>/topics``."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rentlens.functions.wire import decode_key
from rentlens.jobs import publish, retirement
from rentlens.jobs.snapshot import Snapshot
from rentlens.ml.sentiment import (
    fit_sentiment_model,
    model_scorer,
    filter_valid_examples,
)
from rentlens.ml.training import ModelStore
from rentlens.plans.details import detail_records
from rentlens.plans.scope import Scope
from rentlens.queries import HOME_ZIPS
from rentlens.sinks.topics import FolderSink
from rentlens.sources.tables import FolderSources
from rentlens.workspace import resolve_output_folder


def amenity_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Score each property by the summed TF-IDF weight of its amenities, and publish the scores."""
    return publish.publish_amenity_scores(_run(spark, data_dir, output, zips))


def expense_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Score each priced property by affordability (rent plus fees), and publish the scores."""
    return publish.publish_expense_scores(_run(spark, data_dir, output, zips))


def review_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Score each property by lexicon-based sentiment plus star rating, and publish the scores."""
    return publish.publish_review_scores(_run(spark, data_dir, output, zips))


def review_score_learned(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Publish review scores computed with a sentiment model trained on the labelled sentences."""
    run = _run(spark, data_dir, output, zips)
    fitted_model = fit_sentiment_model(
        filter_valid_examples(run.sources["labelled_sentence"])
    )
    model = ModelStore(spark, f"{run.folder}/sentiment").save(fitted_model)
    return publish.publish_review_scores(replace(run, scorer=model_scorer(model)))


def school_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Score each property by its schools, and publish the scores and the top-rated schools."""
    return publish.publish_school_scores(_run(spark, data_dir, output, zips))


def property_details(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Publish names, addresses, ZIPs and price bounds, and return the published records."""
    run = _run(spark, data_dir, output, zips)
    publish.publish_details(run)
    return _sink(spark, run.folder).read().drop("origin")


def publish_all_topics(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Run all five jobs with a simulated restart, and return per-topic totals.

    The first run stops after two jobs; the second must publish exactly the missing records.
    """
    run = _run(spark, data_dir, output, zips)
    next(publish.publish_stepwise(run, list(publish.JOBS), at_once=2), None)
    publish.publish_all(
        _run(spark, data_dir, run.folder, zips), at_once=len(publish.JOBS)
    )
    return publish.compute_topic_totals(_sink(spark, run.folder).read_encoded())


def strict_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Publish only the jobs whose input passes validation, and report every blocking issue."""
    return publish.publish_gated(_run(spark, data_dir, output, zips))


def retire_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive listings that the crawl marked as removed, and delete their keys from the topics."""
    folder = resolve_output_folder(spark, output)
    return retirement.retire_listings(
        FolderSources(spark, data_dir), _sink(spark, folder), folder
    )


def publish_changed_details(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Publish only the inserts, updates and deletes needed to sync the detail topics."""
    return publish.publish_detail_changes(_run(spark, data_dir, output, zips))


def publish_changed_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Publish only new or changed scores, and delete those that no longer exist."""
    return publish.publish_score_changes(_run(spark, data_dir, output, zips))


def record_encoding(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the detail records of all listings, and return their key and value bytes as hex."""
    listings = Scope.everywhere(
        FolderSources(spark, data_dir)["rental_property"]
    ).listings
    sink = _sink(spark, resolve_output_folder(spark, output))
    sink.send(detail_records(listings), "all_details")
    df = sink.read_encoded().withColumn("property", decode_key(col("key")))
    return df.selectExpr(
        "topic", "property", "hex(key) AS key_hex", "hex(value) AS value_hex"
    )


def source_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Snapshot the in-scope rows of the six scraped tables, and return the row counts."""
    sources = FolderSources(spark, data_dir)
    snapshot = Snapshot(spark, resolve_output_folder(spark, output))
    snapshot.take(sources, zips)
    return snapshot.summary(sources)


def _sink(spark: SparkSession, folder: str) -> FolderSink:
    return FolderSink(spark, f"{folder}/topics")


def _run(
    spark: SparkSession, data_dir: str, output: str | None, zips: Sequence[int]
) -> publish.Run:
    folder = resolve_output_folder(spark, output)
    return publish.Run(
        FolderSources(spark, data_dir), zips, _sink(spark, folder), folder
    )
