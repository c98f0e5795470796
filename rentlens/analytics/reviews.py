"""Review analytics: keywords, amenity mentions, rating trends, and rating-sentiment agreement."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    isnotnull,
    ln,
    octet_length,
    posexplode_outer,
    size,
    trunc,
    xxhash64,
    year,
)

from rentlens.functions.text import ascii_words
from rentlens.functions.text import sentences as split_sentences
from rentlens.functions.utc import utc_date
from rentlens.operators.joins import lookup_join, bitmap_prefilter
from rentlens.operators.partitions import repartition_small_scan, compute_num_tasks
from rentlens.operators.top import top_per_group
from rentlens.plans.review import review_sentences, valid_rating
from rentlens.plans.scope import Scope
from rentlens.plans.sentiment import NEUTRAL, Scorer, apply_scorer
from rentlens.workspace import materialize, materialize_counted

TEXT_BYTES_PER_TASK = 16 << 20
# Salt large properties so that each part is at most a quarter of a task's target input size.
_PARTS_PER_TASK = 4


def keywords(reviews: DataFrame, scope: Scope, limit: int = 5) -> DataFrame:
    """Return the top keywords in each property's reviews by TF-IDF.

    Each task counts and ranks the words in about `TEXT_BYTES_PER_TASK` of text, regardless of
    table or file size.
    """
    texts = _partition_texts_by_property(reviews, scope)
    words = texts.select(
        "property", "part", explode(ascii_words(col("content"))).alias("word")
    )
    partial_tf = words.groupBy("property", "part", "word").agg(count("*").alias("tf"))
    # Persist to preserve partitioning. Written to files, the counts compress so well that one
    # input split would hold far too many rows.
    partial_tf.persist(StorageLevel.DISK_ONLY)
    try:
        merged_tf = (
            partial_tf.where("part > 0")
            .groupBy("property", "word")
            .agg(F.sum("tf").alias("tf"))
        )
        term_freqs = partial_tf.where("part = 0").drop("part").unionByName(merged_tf)
        num_properties = partial_tf.agg(count_distinct("property")).scalar()
        doc_freqs = term_freqs.groupBy("word").count()
        idf = materialize(
            doc_freqs.select("word", ln(num_properties / col("count")).alias("idf"))
        )
        weighted = lookup_join(term_freqs, idf, "word").withColumn(
            "weight", expr("tf * idf")
        )
        top_n = top_per_group(
            weighted, ["property"], [F.round("weight", 6).desc(), "word"], limit
        )
        return materialize(top_n.select("property", "position", "word", "tf", "weight"))
    finally:
        partial_tf.unpersist()


def compute_amenity_sentiment(
    reviews: DataFrame, catalog: DataFrame, scorer: Scorer
) -> DataFrame:
    """Aggregate the count and sentiment of review sentences that mention each catalog amenity."""
    tokenized = catalog.select(
        col("id").alias("amenity"), ascii_words(col("name")).alias("words")
    )
    amenity_phrases = materialize(
        tokenized.where("size(words) > 0").selectExpr(
            "amenity",
            "array_join(words, ' ') AS phrase",
            "words[0] AS word",
            "size(words) AS length",
        )
    )
    mentions = _match_phrases(
        apply_scorer(review_sentences(reviews), scorer), amenity_phrases
    )
    phrase_stats = mentions.groupBy("phrase").agg(
        count("*").alias("mentions"),
        count_distinct("property").alias("properties"),
        count_if(col("sentiment") < NEUTRAL).alias("negative"),
        avg("sentiment").alias("avg_sentiment"),
    )
    return (
        amenity_phrases.select("amenity", "phrase")
        .join(phrase_stats, "phrase")
        .drop("phrase")
    )


def crosstab_rating_sentiment(reviews: DataFrame, scorer: Scorer) -> DataFrame:
    """Cross-tabulate star `rating` against `tone`, the review's rounded mean sentiment."""
    scored = apply_scorer(review_sentences(reviews.where(isnotnull("rating"))), scorer)
    per_review = scored.groupBy("review_id", "rating").agg(
        count("*").alias("sentences"),
        floor(avg("sentiment") + 0.5).cast("int").alias("tone"),
    )
    crosstab = per_review.groupBy("rating", "tone").agg(
        count("*").alias("reviews"), F.sum("sentences").alias("sentences")
    )
    rating_window = Window.partitionBy("rating")
    return crosstab.withColumn(
        "share", col("reviews") / F.sum("reviews").over(rating_window)
    )


def compute_monthly_ratings(reviews: DataFrame, scope: Scope) -> DataFrame:
    """Compute each property's mean rating per calendar month and over the trailing 12 months."""
    rated_reviews = reviews.where(valid_rating().isNotNull() & isnotnull("posted_at"))
    month = trunc(utc_date(col("posted_at")), "month").alias("month")
    agg_exprs = count("*").alias("reviews"), F.sum("rating").alias("stars")
    # Aggregation leaves one row per property and month, so the window partitions stay small.
    month_window = Window.partitionBy("property").orderBy(
        year("month") * 12 + F.month("month")
    )
    window_12m = month_window.rangeBetween(-11, Window.currentRow)
    return scope.grouped(rated_reviews, month, *agg_exprs).select(
        "property",
        "month",
        "reviews",
        (col("stars") / col("reviews")).alias("avg_rating"),
        F.sum("reviews").over(window_12m).alias("reviews_12m"),
        (F.sum("stars").over(window_12m) / F.sum("reviews").over(window_12m)).alias(
            "avg_rating_12m"
        ),
    )


def estimate_mean_sentiment(
    reviews: DataFrame, scorer: Scorer, sample_size: int = 200
) -> DataFrame:
    """Estimate each property's mean sentiment from a sample, for scorers that are costly to run.

    Selects the sentences with the lowest hash of review id and position, which samples without
    replacement and does not depend on row order. Sampling uses only the positions, so only the
    sampled sentences are fetched and scored.
    """
    texts = repartition_small_scan(
        reviews.select("id", "property", "content").dropna(), "id"
    )
    sentence_array = split_sentences(col("content"))
    counts = materialize(
        texts.select("id", "property", size(sentence_array).alias("count"))
    )
    counts = counts.where("count > 0")
    positions = counts.selectExpr(
        "id", "property", "explode(sequence(0, count - 1)) AS index"
    )
    hash_order = [xxhash64("id", "index"), "id", "index"]
    by_review = top_per_group(positions, ["property"], hash_order, sample_size).groupBy(
        "id"
    )
    # Each collected list is bounded by `sample_size`.
    sampled_positions = materialize(
        by_review.agg(collect_list("index").alias("indexes"))
    )
    sampled_texts = (
        bitmap_prefilter(texts, sampled_positions, ["id"])
        .join(sampled_positions, "id")
        .withColumn("pieces", sentence_array)
    )
    exploded = sampled_texts.select(
        "property", "pieces", explode("indexes").alias("index")
    )
    sample = exploded.selectExpr("property", "pieces[index] AS sentence")
    estimates = (
        apply_scorer(sample, scorer)
        .groupBy("property")
        .agg(count("*").alias("sampled"), avg("sentiment").alias("avg_sentiment"))
    )
    sentence_totals = counts.groupBy("property").agg(F.sum("count").alias("sentences"))
    return sentence_totals.join(estimates, "property")


def _partition_texts_by_property(reviews: DataFrame, scope: Scope) -> DataFrame:
    """Repartition in-scope `content` by `property` and the salt `part` to bound partition size.

    Small properties use only part 0. Those with too much text are salted across parts 1 to N.
    """
    texts = reviews.select("id", "property", "content").dropna(
        subset=["property", "content"]
    )
    text_bytes = F.sum(octet_length("content")).alias("bytes")
    scoped_sizes = scope.summarised(
        texts, lambda df: df.groupBy("property").agg(text_bytes)
    )
    sizes, total_bytes = materialize_counted(scoped_sizes, col("bytes"))
    num_parts = ceil(col("bytes") * _PARTS_PER_TASK / TEXT_BYTES_PER_TASK)
    part_counts = sizes.select("property", num_parts.alias("parts"))
    # The broadcast stays small: fewer than `_PARTS_PER_TASK` rows per task.
    with_parts = scope.thin_out(texts).join(
        broadcast(part_counts.where("parts > 1")), "property", "left"
    )
    salt = "coalesce(pmod(xxhash64(id, content), parts) + 1, 0) AS part"
    num_tasks = compute_num_tasks(
        reviews.sparkSession, total_bytes, TEXT_BYTES_PER_TASK
    )
    salted = with_parts.selectExpr("property", salt, "content").repartition(
        num_tasks, "property", "part"
    )
    all_salts = "explode(if(parts > 1, sequence(1, parts), array(0))) AS part"
    return salted.join(
        part_counts.selectExpr("property", all_salts), ["property", "part"]
    )


def _match_phrases(scored: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return one row per sentence and distinct `phrase` that it contains as consecutive words.

    N-grams are extracted only where a phrase's first word occurs, and only at that phrase's length.
    """
    sentence_cols = ["review_id", "position", "property", "sentiment"]
    tokenized = scored.select(
        *sentence_cols, ascii_words(col("sentence")).alias("words")
    )
    lookahead = F.slice(
        "words", col("index") + 1, phrases.agg(F.max("length")).scalar()
    )
    tokens = tokenized.select(
        "*", posexplode_outer("words").alias("index", "word")
    ).select(*sentence_cols, "word", lookahead.alias("ahead"))
    candidates = lookup_join(
        tokens, phrases.select("word", "length").distinct(), "word"
    )
    ngrams = candidates.selectExpr(
        *sentence_cols, "array_join(slice(ahead, 1, length), ' ') AS phrase"
    )
    return lookup_join(
        ngrams, phrases.select("phrase"), "phrase", "left_semi"
    ).distinct()
