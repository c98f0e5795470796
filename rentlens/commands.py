"""Handlers for the CLI subcommands."""

import json
from argparse import Namespace
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rentlens.analytics.dashboard import PropertyFilter, matching_properties
from rentlens.functions.text import prose_sentences, sentences
from rentlens.jobs import publish, score_tables
from rentlens.jobs.retirement import retire_listings
from rentlens.jobs.snapshot import Snapshot
from rentlens.ml.pretrained import onnx_scorer
from rentlens.ml.sentiment import model_scorer
from rentlens.ml.training import ModelStore
from rentlens.plans.ranking import EQUAL_WEIGHTS
from rentlens.plans.review import Splitter
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import Scorer, lexicon_scorer
from rentlens.queries import catalog
from rentlens.sinks.tables import Table
from rentlens.sinks.topics import FolderSink, KafkaSink, TopicSink
from rentlens.sources.jdbc import JdbcSources
from rentlens.sources.schemas import conform_to_schema
from rentlens.sources.streams import read_file_stream, read_kafka_topic_log
from rentlens.sources.tables import FolderSources, Sources
from rentlens.streaming.crawl import (
    DetailRecordStream,
    PriceDropStream,
    PropertyTableStream,
)
from rentlens.streaming.job import archive_stream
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

STREAM_JOBS = {
    "amenity-score": AmenityScoreStream,
    "review-score": ReviewScoreStream,
    "review-activity": ReviewActivityStream,
    "property-table": PropertyTableStream,
    "detail-records": DetailRecordStream,
    "price-drops": PriceDropStream,
    "property-index": PropertyIndexStream,
    "price-pairs": PricePairStream,
    "publish-runs": PublishRunStream,
}


class UsageError(ValueError):
    """Raised when arguments are missing or invalid for the selected command."""


def publish_one(spark: SparkSession, args: Namespace) -> None:
    """Run one publishing job."""
    run = _run(spark, args)
    if args.jdbc_options:
        # Jobs scan their tables more than once, so snapshot them to avoid repeated database reads.
        run = run.frozen(["rental_property", *args.job.tables])
    args.job.publish(run, **({"purge": args.purge} if "purge" in args else {}))


def publish_all(spark: SparkSession, args: Namespace) -> None:
    """Run all or some publishing jobs on one snapshot; a restart skips those that finished."""
    executed_jobs = publish.publish_all(_run(spark, args), args.jobs, args.at_once)
    print("ran:", ", ".join(executed_jobs) or "nothing, as all jobs had finished")


def publish_gated(spark: SparkSession, args: Namespace) -> None:
    """Run the publishing jobs whose input passes validation, and report all failures."""
    violations = publish.publish_gated(_run(spark, args), args.jobs)
    if not violations.isEmpty():
        violations.groupBy("job", "reason").sum("faults").orderBy(
            "job", "reason"
        ).show()
        raise SystemExit(f"these jobs sent nothing; see {args.run_folder}/report")


def retire(spark: SparkSession, args: Namespace) -> None:
    """Archive listings the crawl detected as removed, and delete their keys from the topics."""
    retire_listings(
        _build_folder_sources(spark, args), _sink(spark, args), args.run_folder
    ).show()


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Copy the in-scope rows of the scraped tables; the copy can then serve as --source."""
    Snapshot(spark, args.output).take(_build_sources(spark, args), args.zips)


def rank(spark: SparkSession, args: Namespace) -> None:
    """Rank the listings by a weighted blend of the four scores."""
    weights = dict(args.weights) or EQUAL_WEIGHTS
    scorer = _build_scorer(spark, args)
    sources = _build_sources(spark, args)
    splitter = _splitter(args)
    ranking = score_tables.write_ranking(
        sources, args.zips, args.output, weights, scorer, splitter
    )
    ranking.orderBy("position").show(truncate=False)


def areas(spark: SparkSession, args: Namespace) -> None:
    """Score all or selected areas, treating each as an independent market."""
    score_tables.write_area_scores(
        _build_folder_sources(spark, args), args.output, args.areas
    ).show()


def search(spark: SparkSession, args: Namespace) -> None:
    """Filter the published properties by ZIP and by bounds on prices and scores."""
    lower_bounds = dict(args.at_least)
    upper_bounds = dict(args.at_most)
    bounds = {
        topic: (lower_bounds.get(topic), upper_bounds.get(topic))
        for topic in lower_bounds | upper_bounds
    }
    log = _build_folder_sources(spark, args)["topic_log"]
    matches = matching_properties(log, PropertyFilter(args.zips or (), bounds))
    Table(spark, args.output).replace(matches).show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and write its result under --output."""
    query_fn = catalog()[args.name]
    query_params = signature(query_fn).parameters
    if args.zips and "zips" not in query_params:
        raise UsageError(f"{args.name} takes no --zips")
    options = {"zips": args.zips, "output": f"{args.output}/work"}
    kwargs = {
        name: value for name, value in options.items() if value and name in query_params
    }
    Table(spark, f"{args.output}/result").replace(
        query_fn(spark, args.source, **kwargs)
    ).show()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on a landing folder or on the Kafka topics."""
    factories = {
        "scope": lambda: _scope(spark, args),
        "properties": lambda: _build_folder_sources(spark, args)["rental_property"],
        "scorer": lambda: _scorer(spark, args),
        "splitter": lambda: _splitter(args),
        "sink": lambda: _sink(spark, args),
    }
    job_cls = STREAM_JOBS[args.job]
    dependencies = {
        name: build()
        for name, build in factories.items()
        if name in signature(job_cls).parameters
    }
    stream = _read_stream(spark, args, job_cls.input_table)
    job_cls(spark, args.run_folder, **dependencies).start(
        stream, args.every
    ).awaitTermination()


def archive(spark: SparkSession, args: Namespace) -> None:
    """Append topic records to the topic_log table used by the reports."""
    table_path = FolderSources(spark, args.output).path_of("topic_log")
    records = _read_stream(spark, args, "topic_log")
    archive_stream(records, table_path, args.run_folder, args.every).awaitTermination()


def _read_stream(spark: SparkSession, args: Namespace, table: str) -> DataFrame:
    if args.landing:
        return read_file_stream(spark, table, args.landing, args.files_per_batch)
    if table != "topic_log":
        raise UsageError(f"this job reads {table} and so needs --landing")
    return read_kafka_topic_log(spark, _read_options(args.kafka_source))


def _run(spark: SparkSession, args: Namespace) -> publish.Run:
    return publish.Run(
        _build_sources(spark, args),
        args.zips,
        _sink(spark, args),
        args.run_folder,
        strict=args.strict,
        ordered=args.ordered,
        scorer=_build_scorer(spark, args),
        splitter=_splitter(args),
    )


def _build_sources(spark: SparkSession, args: Namespace) -> Sources:
    if not args.jdbc_options:
        return _build_folder_sources(spark, args)
    options = _read_options(args.jdbc_options)
    fallback = _build_folder_sources(spark, args) if args.source else None
    return JdbcSources(
        spark, options, args.zips, args.connections, dict(args.relations), fallback
    )


def _build_folder_sources(spark: SparkSession, args: Namespace) -> Sources:
    if not args.source:
        raise UsageError("this job needs --source")
    source_snapshot = Snapshot(spark, args.source)
    return (
        source_snapshot
        if source_snapshot.is_begun()
        else FolderSources(spark, args.source)
    )


def _scope(spark: SparkSession, args: Namespace) -> Scope:
    listings = _build_folder_sources(spark, args)["rental_property"]
    return (
        Scope.of_zips(listings, args.zips).stored()
        if args.zips
        else Scope.everywhere(listings)
    )


def _sink(spark: SparkSession, args: Namespace) -> TopicSink:
    if args.kafka_sink:
        return KafkaSink(_read_options(args.kafka_sink))
    if args.folder_sink:
        return FolderSink(spark, args.folder_sink)
    raise UsageError("this job needs --kafka-sink or --folder-sink")


def _build_scorer(spark: SparkSession, args: Namespace) -> Scorer | None:
    if args.onnx_model:
        return onnx_scorer(spark, args.onnx_model)
    if args.learned_model:
        return model_scorer(ModelStore(spark, args.learned_model).load())
    if args.word_list:
        return lexicon_scorer(
            conform_to_schema(spark.read.parquet(args.word_list), "sentiment_word")
        )
    return None


def _splitter(args: Namespace) -> Splitter:
    """Select the splitter; neural models are trained with punctuation and abbreviations intact."""
    return prose_sentences if args.onnx_model else sentences


def _scorer(spark: SparkSession, args: Namespace) -> Scorer:
    scorer = _build_scorer(spark, args)
    return scorer or lexicon_scorer(
        _build_folder_sources(spark, args)["sentiment_word"]
    )


def _read_options(path: str) -> dict[str, str]:
    """Read connection options from a JSON file, keeping credentials out of the process list."""
    options = json.loads(Path(path).read_text(encoding="utf-8"))
    return {name: str(value) for name, value in options.items()}
