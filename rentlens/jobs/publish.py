"""The five jobs that publish the four scores and the listing details to their topics.

Each job validates its sources, quarantines invalid rows, then computes and publishes its result.
A run keeps a journal in its folder, so rerunning with the same folder resumes the run without
sending duplicates.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    octet_length,
)

from rentlens.files import Folder
from rentlens.functions.text import sentences
from rentlens.jobs.snapshot import Snapshot
from rentlens.parallel import run_in_parallel
from rentlens.plans import amenity, details, expense, review, school
from rentlens.plans.changes import get_changed_records
from rentlens.plans.ranking import build_all_score_records, compute_all_scores
from rentlens.plans.rejects import get_null_score_rejects
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import Scorer, lexicon_scorer
from rentlens.plans.topics import SCORE_TOPICS, build_score_records
from rentlens.sinks.journal import Journal
from rentlens.sinks.tables import Table
from rentlens.sinks.topics import TopicSink
from rentlens.sources.tables import Sources, open_tables
from rentlens.workspace import materialize

_log = logging.getLogger(__name__)


class InvalidRowsError(ValueError):
    """Raised when a strict run encounters invalid input rows or a null score."""


@dataclass(frozen=True)
class Run:
    """Configuration for one publishing run.

    `folder` holds the journal, quarantine and snapshot. With `strict`, an invalid row or a null
    score fails the job before it publishes anything. `ordered` sends in ascending property order.
    `scorer` and `splitter` override the review score's lexicon and punctuation-based splitting.
    """

    sources: Sources
    zips: Sequence[int]
    sink: TopicSink
    folder: str
    strict: bool = False
    ordered: bool = False
    scorer: Scorer | None = None
    splitter: review.Splitter = sentences

    def scope(self) -> Scope:
        """Return the scope of listings that this run publishes."""
        return Scope.of_sources(self.sources, self.zips)

    def open(self, *table_names: str) -> tuple[Scope, *tuple[DataFrame, ...]]:
        """Return the scope, followed by the named tables."""
        tables = open_tables(self.sources, ["rental_property", *table_names])
        return self.scope(), *(tables[name] for name in table_names)

    def quarantine(self) -> Table:
        """Return the table of rejected rows, which holds one load per job."""
        return Table(self.sources.spark, f"{self.folder}/quarantine")

    def findings(self, job: str) -> Table:
        """Return the table of validation failures from the job's last strict attempt."""
        return Table(self.sources.spark, f"{self.folder}/findings/{job}")

    def frozen(self, table_names: Sequence[str]) -> "Run":
        """Return a copy of this run that reads the tables from a snapshot taken on first start."""
        snapshot = Snapshot(
            self.sources.spark, f"{self.folder}/snapshot", others=self.sources
        )
        snapshot.take(self.sources, self.zips, table_names)
        self.claim_folder()
        return replace(self, sources=snapshot)

    def has_finished(self, job: str) -> bool:
        """Check whether the journal marks all of the job's records as delivered."""
        return self._journal().has_finished(job)

    def set_aside(self, job: str, rejects: DataFrame) -> None:
        """Quarantine a job's invalid rows or, in strict mode, store them all and raise."""
        self.claim_folder()
        if not self.strict:
            self.quarantine().append(rejects, job)
        elif sample_row := self.findings(job).replace(rejects).first():
            raise InvalidRowsError(
                f"the {job} job cannot use rows such as {sample_row.asDict()}"
            )

    def screened(
        self, job: str, rejects: DataFrame, score_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Run `score_fn` and quarantine rejects in parallel; in strict mode, validate first."""
        if self.strict:
            self.set_aside(job, rejects)
            return score_fn()
        return run_in_parallel(
            self.sources.spark, score_fn, lambda: self.set_aside(job, rejects)
        )[0]

    def claim_folder(self) -> None:
        """Pin the folder to this run's ZIPs, or fail if it was initialized with different ones."""
        Folder(self.sources.spark, self.folder).pin_text(
            "zips", str(sorted(set(self.zips)))
        )

    def deliver(self, job: str, records: DataFrame) -> None:
        """Send and journal a job's records, skipping those sent by an earlier attempt."""
        self.claim_folder()
        self._journal().deliver(job, records, self.ordered)

    def _journal(self) -> Journal:
        return Journal(self.sources.spark, f"{self.folder}/journal", self.sink)


def publish_amenity_scores(run: Run) -> DataFrame:
    """Publish each property's summed TF-IDF amenity weight to the ``amenity`` topic."""
    scope, mentions = run.open("property_amenity_map")
    counts = amenity.amenity_counts(mentions, scope)
    scores = run.screened(
        "amenity",
        amenity.get_amenity_rejects(mentions, scope),
        lambda: materialize(
            amenity.compute_amenity_scores(counts, scope).drop("mentions")
        ),
    )
    run.deliver("amenity", build_score_records(scores, "amenity", "amenity_score"))
    return scores


def publish_expense_scores(run: Run) -> DataFrame:
    """Publish each priced property's affordability score to the ``expense`` topic."""
    scope, fees = run.open("expenses")
    scores = run.screened(
        "expense",
        expense.expense_rejects(fees, scope),
        lambda: expense.compute_expense_scores(
            expense.expense_totals(fees, scope), scope
        ),
    )
    run.deliver("expense", build_score_records(scores, "expense", "expense_score"))
    return scores


def publish_review_scores(run: Run) -> DataFrame:
    """Publish each property's mean sentiment plus mean rating to the ``reviewscore`` topic."""
    scope, reviews = run.open("review")
    scorer = run.scorer or lexicon_scorer(run.sources["sentiment_word"])
    scores = materialize(review.score_reviews(reviews, scope, scorer, run.splitter))
    if run.strict:
        run.set_aside(
            "review", get_null_score_rejects(scores, "review", "review_score")
        )
    run.deliver("review", build_score_records(scores, "reviewscore", "review_score"))
    return scores


def publish_school_scores(run: Run) -> DataFrame:
    """Publish ``schoolscore``, and the top-rated schools to ``schoolname`` and ``schoolrating``."""
    scope, links, schools = run.open("property_school", "school")
    linked_schools = materialize(school.school_links(links, schools, scope))
    scores = school.compute_school_scores(linked_schools, scope)
    if run.strict:
        run.set_aside(
            "school", get_null_score_rejects(scores, "school", "school_score")
        )
    best_school_records = school.build_best_school_records(
        school.get_best_schools(linked_schools, scores, schools)
    )
    run.deliver(
        "school",
        build_score_records(scores, "schoolscore", "school_score").unionByName(
            best_school_records
        ),
    )
    return scores.select(
        "property",
        "avg_students",
        "avg_rating",
        "school_score",
        "best_rating",
        "best_links",
    )


def publish_details(run: Run) -> DataFrame:
    """Publish each listing to ``name``, ``address``, ``zip``, ``minprice`` and ``maxprice``."""
    listings = run.scope().listings
    run.set_aside("details", details.get_detail_rejects(listings))
    records = details.detail_records(listings)
    run.deliver("details", records)
    return records


class Job(NamedTuple):
    """A publishing job and the scraped tables it reads besides the listings."""

    publish: Callable[[Run], DataFrame]
    tables: tuple[str, ...]


JOBS = {
    "details": Job(publish_details, ()),
    "amenity": Job(publish_amenity_scores, ("property_amenity_map",)),
    "expense": Job(publish_expense_scores, ("expenses",)),
    "review": Job(publish_review_scores, ("review",)),
    "school": Job(publish_school_scores, ("property_school", "school")),
}
# Strict-mode failure reasons, keyed by job and by the source table of the invalid rows.
_STRICT_RULES = {
    "details": {"rental_property": "bad_price"},
    "amenity": {"property_amenity_map": "null_amenity"},
    "expense": {"rental_property": "bad_rent", "expenses": "bad_fee"},
    "review": {"review": "null_score"},
    "school": {"school": "null_score"},
}


def publish_stepwise(
    run: Run, jobs: Sequence[str], at_once: int
) -> Iterator[list[str]]:
    """Run pending jobs in parallel, `at_once` per step, and yield each step's job names.

    All schemas are validated before anything is written, and all jobs read the same source
    snapshot, even after a restart.
    """
    snapshot_run = run.frozen(_get_required_tables(run, jobs))
    pending_jobs = [job for job in dict.fromkeys(jobs) if not run.has_finished(job)]
    for start in range(0, len(pending_jobs), at_once):
        step = pending_jobs[start : start + at_once]
        run_in_parallel(
            run.sources.spark,
            *(partial(JOBS[job].publish, snapshot_run) for job in step),
        )
        yield step


def publish_all(
    run: Run, jobs: Sequence[str] = tuple(JOBS), at_once: int = 1
) -> list[str]:
    """Run `publish_stepwise` to completion and return the names of the jobs it ran."""
    return [job for step in publish_stepwise(run, jobs, at_once) for job in step]


def publish_gated(run: Run, jobs: Sequence[str] = tuple(JOBS)) -> DataFrame:
    """Publish in strict mode and property order, then write and return a validation report.

    A job that fails validation sends nothing; the others still publish. The report has one row
    per `job`, `property` and `reason`, with the number of invalid source rows as `faults`.
    """
    strict_run = replace(run, strict=True, ordered=True).frozen(
        _get_required_tables(run, jobs)
    )

    def try_publish(job: str) -> DataFrame:
        try:
            JOBS[job].publish(strict_run)
        except InvalidRowsError as exc:
            _log.warning("%s", exc)
        job_label = lit(
            "property_details" if job == "details" else f"{job}_score"
        ).alias("job")
        failures = (
            strict_run.findings(job).read().replace(_STRICT_RULES[job], subset="source")
        )
        return failures.groupBy(
            job_label, "property", col("source").alias("reason")
        ).count()

    job_reports = run_in_parallel(
        run.sources.spark, *(partial(try_publish, job) for job in dict.fromkeys(jobs))
    )
    report = reduce(DataFrame.unionByName, job_reports).withColumnRenamed(
        "count", "faults"
    )
    return Table(run.sources.spark, f"{run.folder}/report").replace(report)


def publish_detail_changes(run: Run) -> DataFrame:
    """Publish only the detail records that differ from `topic_log`, including deletes."""
    scope, topic_log = run.open("topic_log")
    changes = materialize(details.get_changed_detail_records(scope.listings, topic_log))
    run.deliver("detail_changes", changes.drop("action"))
    return changes


def publish_score_changes(
    run: Run, tolerance: float = 0.001, purge: bool = False
) -> DataFrame:
    """Publish only the scores that differ from `topic_log`, and delete those that no longer exist.

    Scores are relative, so almost any new row shifts all of them slightly. A score is skipped if
    its relative change since it was last published is below `tolerance`. Scores of listings in
    other ZIPs belong to other markets and are deleted only with `purge`.
    """
    scope, topic_log = run.open("topic_log")
    desired_records = build_all_score_records(
        compute_all_scores(run.sources, scope, run.scorer, run.splitter)
    )
    changes = get_changed_records(desired_records, topic_log, SCORE_TOPICS, tolerance)
    changes = materialize(
        changes if purge else _filter_in_scope_or_unlisted(changes, run.sources, scope)
    )
    run.deliver("score_changes", changes.drop("action"))
    return changes


def compute_topic_totals(encoded_records: DataFrame) -> DataFrame:
    """Count a sink's records, distinct keys, tombstones and value bytes per topic."""
    return encoded_records.groupBy("topic").agg(
        count("*").alias("records"),
        count_distinct("key").alias("properties"),
        count_if(isnull("value")).alias("null_values"),
        coalesce(F.sum(octet_length("value")), lit(0)).alias("value_bytes"),
    )


def _get_required_tables(run: Run, jobs: Sequence[str]) -> list[str]:
    unknown_jobs = sorted(set(jobs) - set(JOBS))
    if unknown_jobs:
        raise ValueError(f"unknown jobs: {', '.join(unknown_jobs)}")
    table_names = [
        "rental_property",
        *(name for job in jobs for name in JOBS[job].tables),
    ]
    return (
        [*table_names, "sentiment_word"]
        if "review" in jobs and run.scorer is None
        else table_names
    )


def _filter_in_scope_or_unlisted(
    records: DataFrame, sources: Sources, scope: Scope
) -> DataFrame:
    """Keep records whose property is in scope or has no listing.

    ZIP-filtered sources cannot distinguish an unlisted key from one in another ZIP, so in that
    case only in-scope records are kept.
    """
    if sources.zips is not None:
        filtered_records = records.join(scope.listings, "property", "left_semi")
    else:
        all_listings = Scope.everywhere(sources["rental_property"]).listings
        out_of_scope = all_listings.join(scope.listings, "property", "left_anti")
        filtered_records = records.join(out_of_scope, "property", "left_anti")
    return filtered_records.select(*records.columns)
