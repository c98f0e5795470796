"""Entry points that backfill the streaming jobs by replaying a stored table in micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import lexicon_scorer
from rentlens.queries import HOME_ZIPS
from rentlens.sinks.topics import FolderSink
from rentlens.sources.streams import replay
from rentlens.sources.tables import FolderSources
from rentlens.streaming.crawl import (
    DetailRecordStream,
    PriceDropStream,
    PropertyTableStream,
)
from rentlens.streaming.job import StreamJob
from rentlens.streaming.scores import (
    AmenityScoreStream,
    ReviewActivityStream,
    ReviewScoreStream,
)
from rentlens.streaming.topics import (
    PricePairStream,
    PropertyIndexStream,
    PublishRunStream,
)
from rentlens.workspace import resolve_output_folder


def stream_amenity_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Update amenity scores from a stream of amenity mentions."""
    tables = FolderSources(spark, data_dir)
    scope = Scope.of_zips(tables["rental_property"], zips).stored()
    return _backfill(
        AmenityScoreStream(spark, resolve_output_folder(spark, output), scope), tables
    )


def stream_review_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    zips: Sequence[int] = HOME_ZIPS,
) -> DataFrame:
    """Update and publish review scores from a stream of reviews."""
    tables = FolderSources(spark, data_dir)
    folder = resolve_output_folder(spark, output)
    scope = Scope.of_zips(tables["rental_property"], zips).stored()
    scorer = lexicon_scorer(tables["sentiment_word"])
    sink = FolderSink(spark, f"{folder}/topics")
    return _backfill(ReviewScoreStream(spark, folder, scope, scorer, sink), tables)


def stream_review_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate review counts and ratings per ZIP over sliding four-week windows."""
    tables = FolderSources(spark, data_dir)
    job = ReviewActivityStream(
        spark, resolve_output_folder(spark, output), tables["rental_property"]
    )
    return _backfill(job, tables)


def stream_property_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert a stream of crawled pages into the listings table."""
    tables = FolderSources(spark, data_dir)
    job = PropertyTableStream(
        spark, resolve_output_folder(spark, output), tables["rental_property"]
    )
    return _backfill(job, tables)


def stream_detail_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish listing details from a stream of crawled pages, and return the published records."""
    folder = resolve_output_folder(spark, output)
    sink = FolderSink(spark, f"{folder}/topics")
    _backfill(DetailRecordStream(spark, folder, sink), FolderSources(spark, data_dir))
    return sink.read().selectExpr("origin AS crawl_id", "* EXCEPT (origin)")


def stream_price_drops(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert whenever a crawled listing's rent drops by 5% or more."""
    job = PriceDropStream(spark, resolve_output_folder(spark, output))
    return _backfill(job, FolderSources(spark, data_dir))


def stream_property_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the search index from a stream of topic records."""
    job = PropertyIndexStream(spark, resolve_output_folder(spark, output))
    return _backfill(job, FolderSources(spark, data_dir)).drop("updated_at")


def stream_price_pairs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join minimum and maximum prices into ranges, keeping unmatched minimum prices."""
    job = PricePairStream(spark, resolve_output_folder(spark, output))
    return _backfill(job, FolderSources(spark, data_dir))


def stream_publish_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the time span, record count and resent keys of each publishing run on the topics."""
    job = PublishRunStream(spark, resolve_output_folder(spark, output))
    return _backfill(job, FolderSources(spark, data_dir))


def _backfill(job: StreamJob, tables: FolderSources) -> DataFrame:
    return job.catch_up(replay(tables, job.input_table, job.folder))
