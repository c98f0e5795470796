"""Keyword search over listing names and addresses, ranked by BM25."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    lit,
    ln,
    size,
    sort_array,
    struct,
)

from rentlens.functions.text import unicode_words
from rentlens.operators.joins import lookup_join, bitmap_prefilter
from rentlens.operators.partitions import repartition_small_scan
from rentlens.operators.top import top_per_group
from rentlens.parallel import run_in_parallel
from rentlens.workspace import materialize

# Standard BM25 parameters: term frequency saturation and document length normalization.
K1, B = 1.2, 0.75


def search_listings(
    properties: DataFrame, searches: DataFrame, limit: int = 10
) -> DataFrame:
    """For each search, return the most relevant listings that contain all of its keywords.

    Searches with the same terms are evaluated once. Each is joined only to listings containing its
    two rarest terms, and the remaining terms are checked with a row-level filter.
    """
    text = concat_ws(" ", "name", "address")
    terms = sort_array(array_distinct(unicode_words(col("keywords"))))
    listings = repartition_small_scan(properties.select("id", "name", "address"), "id")
    documents, search_terms = run_in_parallel(
        properties.sparkSession,
        lambda: materialize(
            listings.select("id", unicode_words(text)).toDF("property", "words")
        ),
        lambda: materialize(searches.select("id", terms).toDF("search_id", "terms")),
    )
    search_terms = search_terms.where("size(terms) > 0").withColumn(
        "query", array_join("terms", " ")
    )
    postings = documents.withColumn("term", explode(array_distinct("words")))
    queries = materialize(_build_weighted_queries(search_terms, postings, documents))
    matches = _find_candidates(postings, queries).where(
        "forall(weights, wanted -> array_contains(words, wanted.term))"
    )
    scored = _with_relevance(matches, documents).select(
        "query", "property", "relevance"
    )
    top_n = top_per_group(
        scored, ["query"], [F.round("relevance", 9).desc(), "property"], limit
    )
    results = lookup_join(
        search_terms.select("search_id", "query"), materialize(top_n), "query"
    )
    return results.select("search_id", "position", "property", "relevance")


def _find_candidates(postings: DataFrame, queries: DataFrame) -> DataFrame:
    """Join listings to queries on `term` and `second`, prefiltering to shuffle only candidates."""
    prefiltered = bitmap_prefilter(postings, queries, ["term"])
    join_keys = ["term", "second"]
    term_pairs = prefiltered.withColumn("second", explode(array_distinct("words")))
    return lookup_join(
        bitmap_prefilter(term_pairs, queries, join_keys), queries, join_keys
    )


def _build_weighted_queries(
    search_terms: DataFrame, postings: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each distinct `query` with IDF `weights` and two rarest terms (`term`, `second`)."""
    query_terms = search_terms.select(
        "query", explode("terms").alias("term")
    ).distinct()
    doc_freqs = postings.groupBy("term").agg(count("*").alias("df"))
    doc_freqs = materialize(
        doc_freqs.join(query_terms.select("term").distinct(), "term", "left_semi")
    )
    num_docs = documents.agg(count("*")).scalar()
    doc_freq = coalesce("df", lit(0))
    idf = ln(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
    weighted = lookup_join(query_terms, doc_freqs, "term", "left").withColumn(
        "idf", idf
    )
    # Each list is bounded by the terms of one user query. Single-term queries reuse it as `second`.
    rarest_first = sort_array(collect_list(struct("idf", "term")), asc=False).term
    return weighted.groupBy("query").agg(
        sort_array(collect_list(struct("term", "idf"))).alias("weights"),
        rarest_first[0].alias("term"),
        coalesce(get(rarest_first, 1), rarest_first[0]).alias("second"),
    )


def _with_relevance(matches: DataFrame, documents: DataFrame) -> DataFrame:
    mean_length = documents.agg(avg(size("words"))).scalar()
    with_norm = matches.withColumn(
        "damping", K1 * (1 - B + B * size("words") / mean_length)
    )
    tf = "(size(words) - size(array_remove(words, wanted.term)))"
    term_score = f"wanted.idf * {K1 + 1}D * {tf} / ({tf} + damping)"
    bm25_score = expr(
        f"aggregate(weights, 0D, (total, wanted) -> total + {term_score})"
    )
    return with_norm.withColumn("relevance", bm25_score)
