"""Tests for the streaming jobs with out-of-order rows, restarts and replayed micro-batches."""

from itertools import islice, product
from pathlib import Path
from string import ascii_lowercase
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rentlens.functions.text import prose_sentences
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import MAX_INLINE_WORDS, lexicon_scorer
from rentlens.queries import HOME_ZIPS
from rentlens.sinks.topics import FolderSink
from rentlens.sources.streams import read_file_stream
from rentlens.sources.tables import FolderSources
from rentlens.streaming.crawl import (
    DetailRecordStream,
    PriceDropStream,
    PropertyTableStream,
)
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
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    make_df,
    count_shuffled_rows,
    write_tables,
)

JOBS = {
    "stream_amenity_score": AmenityScoreStream,
    "stream_review_score": ReviewScoreStream,
    "stream_review_activity": ReviewActivityStream,
    "stream_property_upsert": PropertyTableStream,
    "stream_detail_records": DetailRecordStream,
    "stream_price_drops": PriceDropStream,
    "stream_property_index": PropertyIndexStream,
    "stream_price_pairs": PricePairStream,
    "stream_publish_runs": PublishRunStream,
}


def make_sink(spark, folder):
    return FolderSink(spark, f"{folder}/topics")


def make_job(name, spark, job_dir, data_dir):
    """Create a new job instance for the named query, simulating a restart."""
    tables = FolderSources(spark, data_dir)
    sink = make_sink(spark, job_dir)
    listings_df = tables["rental_property"]
    lexicon_df = tables["sentiment_word"]
    scope = Scope.of_zips(listings_df, HOME_ZIPS)
    extra_args = {
        AmenityScoreStream: [scope],
        ReviewScoreStream: [scope, lexicon_scorer(lexicon_df), sink],
        ReviewActivityStream: [listings_df],
        PropertyTableStream: [listings_df],
        DetailRecordStream: [sink],
    }
    return JOBS[name](spark, str(job_dir), *extra_args.get(JOBS[name], []))


def process_rows(job, rows):
    """Write rows to the landing directory and run the job on all available input."""
    landing_dir = Path(job.folder) / "landing"
    landing_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(job.input_table, rows), landing_dir / f"{uuid4().hex}.parquet"
    )
    return job.catch_up(
        read_file_stream(
            job.spark, job.input_table, str(landing_dir), files_per_batch=1
        )
    )


def inject_failure_after_write(job):
    """Make the job fail after writing a micro-batch, so Spark replays that batch on restart."""
    original_process = job.process

    def process_and_fail(batch_df, load_id):
        original_process(batch_df, load_id)
        raise RuntimeError("stopped")

    job.process = process_and_fail
    return job


def read_result(job):
    if isinstance(job, DetailRecordStream):
        published_df = make_sink(job.spark, job.folder).read()
        return published_df.selectExpr("origin AS crawl_id", "* EXCEPT (origin)")
    return job.read().drop("updated_at")


@pytest.mark.parametrize("name", JOBS)
def test_results_match_sql_before_and_after_failure_recovery(
    spark, odd_folder, tmp_path, concurrently, name
):
    def check_job(name):
        def restart_job():
            return make_job(name, spark, tmp_path / name, odd_folder)

        input_table = restart_job().input_table
        first_batch, second_batch, third_batch = (
            EDGE_CASE_TABLES[input_table][i::3] for i in range(3)
        )
        process_rows(restart_job(), first_batch)
        partial_data_dir = write_tables(
            tmp_path / f"{name}_so_far", EDGE_CASE_TABLES | {input_table: first_batch}
        )
        assert_matches_sql(read_result(restart_job()), partial_data_dir, name)
        with pytest.raises(StreamingQueryException, match="stopped"):
            process_rows(inject_failure_after_write(restart_job()), second_batch)
        process_rows(restart_job(), third_batch)
        assert_matches_sql(read_result(restart_job()), odd_folder, name)

    concurrently(check_job)


def test_late_crawl_retracts_one_alert_and_emits_another(spark, tmp_path):
    def make_crawl(crawl_id, day, rent):
        return crawl_id, 1, at(days=day), False, None, None, None, f"{rent}-2000"

    job = PriceDropStream(spark, str(tmp_path))
    alerts_df = process_rows(job, [make_crawl(1, 1, 1000), make_crawl(2, 3, 950)]).drop(
        "property", "seen_at"
    )
    assert_same_rows(alerts_df, [(2, 950, 1000)])
    alerts_df = process_rows(job, [make_crawl(3, 2, 900)]).drop("property", "seen_at")
    assert_same_rows(alerts_df, [(3, 900, 1000)])


def test_late_record_merges_two_publish_runs(spark, tmp_path):
    def make_record(offset, minute):
        return offset, "zip", 1, None, at(minutes=minute)

    job = PublishRunStream(spark, str(tmp_path))
    assert process_rows(job, [make_record(1, 0), make_record(2, 120)]).count() == 2
    runs_df = process_rows(job, [make_record(3, 60), make_record(2, 120)])
    assert_same_rows(runs_df, [("zip", at(), at(minutes=120), 3, 1, 0, 2)])


def test_publishes_only_scores_changed_by_batch(spark, odd_folder, tmp_path):
    def make_review(review_id, property_id, rating):
        return review_id, property_id, "Fine.", rating, None, None, None

    job = make_job("stream_review_score", spark, tmp_path, odd_folder)
    process_rows(job, [make_review(1, 1, 5), make_review(2, 900, 5)])
    process_rows(job, [make_review(3, 900, 1)])
    process_rows(job, [make_review(4, 1, 1)])
    published_df = (
        make_sink(spark, tmp_path).read().select("topic", "property", "num_value")
    )
    assert_same_rows(published_df, [("reviewscore", 1, 7.0), ("reviewscore", 1, 5.0)])


def test_review_stream_supports_large_lexicon_and_custom_sentence_splitter(
    spark, tmp_path
):
    words = islice(
        map("".join, product(ascii_lowercase, repeat=4)), MAX_INLINE_WORDS + 1
    )
    scorer = lexicon_scorer(
        make_df(spark, "sentiment_word", [(word, 1) for word in words])
    )
    scope = Scope.everywhere(spark.range(2))
    sink = make_sink(spark, tmp_path)
    job = ReviewScoreStream(spark, str(tmp_path), scope, scorer, sink, prose_sentences)
    scores_df = process_rows(
        job, [(1, 1, "Mr. Li is able. So is 3.5 m.", 4, None, None, None)]
    )
    assert_same_rows(scores_df, [(1, 2, 2.5 + 4)])


@pytest.mark.parametrize("kind", [PriceDropStream, PublishRunStream])
def test_small_in_order_batch_does_not_shuffle_history(spark, tmp_path, kind):
    def make_batch(ids):
        crawl_rows = [
            (n, n % 500, at(seconds=n), False, None, None, None, "9-9") for n in ids
        ]
        topic_rows = [(n, "zip", n % 500, None, at(seconds=n)) for n in ids]
        rows = crawl_rows if kind is PriceDropStream else topic_rows
        return job.prepare(make_df(spark, kind.input_table, rows))

    job = kind(spark, str(tmp_path))
    assert (
        count_shuffled_rows(
            spark, lambda: job.process(make_batch(range(5000)), "history")
        )
        >= 5000
    )
    assert (
        count_shuffled_rows(
            spark, lambda: job.process(make_batch(range(5000, 5005)), "next")
        )
        < 100
    )


def test_uses_rocksdb_state_store_in_new_session(spark, tmp_path):
    session = spark.newSession()
    job = DetailRecordStream(session, str(tmp_path), make_sink(session, tmp_path))
    process_rows(job, EDGE_CASE_TABLES["property_crawl"][:3])
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )
