"""Sentence sentiment scorers.

A scorer takes a DataFrame with a `sentence` column and adds `sentiment`, an integer from 0 (very
negative) to 4 (very positive). This module provides the lexicon-based scorer; see `rentlens.ml`
for model-based scorers.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)

from rentlens.functions.text import ascii_words
from rentlens.operators.joins import lookup_join
from rentlens.workspace import materialize

Scorer = Callable[[DataFrame], DataFrame]

MOST_NEGATIVE, NEUTRAL, MOST_POSITIVE = 0, 2, 4
MAX_INLINE_WORDS = 20_000


@dataclass(frozen=True)
class InlineLexicon:
    """A scorer with an inlined lexicon, cheaper to run in the scan stage than shuffling text."""

    polarities: Mapping[str, int]

    def __call__(self, sentences: DataFrame) -> DataFrame:
        return _score_inline(sentences, self.polarities)


def lexicon_scorer(
    lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS
) -> Scorer:
    """Build a scorer that adds the `polarity` of each `word` to `NEUTRAL` and clamps the result.

    A lexicon of up to `max_inline_words` is inlined into the expression as hash sets, so scoring
    needs no shuffle. A larger lexicon is joined.
    """
    polar_words = lexicon.where(col("word").rlike(r"\A[a-z]+\z")).where("polarity != 0")
    polarities = dict(polar_words.select("word", "polarity").take(max_inline_words + 1))
    if len(polarities) > max_inline_words:
        return lambda sentences: _score_by_join(sentences, polar_words)
    return InlineLexicon(polarities)


def apply_scorer(sentences: DataFrame, scorer: Scorer) -> DataFrame:
    """Score the sentences, failing the job on a null, fractional or out-of-range sentiment."""
    sentiment = col("sentiment")
    is_valid = sentiment.isin(list(range(MOST_NEGATIVE, MOST_POSITIVE + 1)))
    error_message = (
        f"a scorer must give whole numbers from {MOST_NEGATIVE} to {MOST_POSITIVE}"
    )
    validated = when(is_valid, sentiment.cast("int")).otherwise(
        raise_error(error_message)
    )
    return scorer(sentences).withColumn("sentiment", validated)


def _score_inline(sentences: DataFrame, polarities: Mapping[str, int]) -> DataFrame:
    def format_in_list(*target_polarities: int) -> str:
        return ", ".join(
            f"'{word}'"
            for word, value in polarities.items()
            if value in target_polarities
        )

    values = sorted(set(polarities.values()))
    when_clauses = " ".join(
        f"WHEN word IN ({format_in_list(value)}) THEN {value}" for value in values
    )
    # Most words are not in the lexicon, so check that first to resolve them in one lookup.
    polarity_sql = (
        f"CASE WHEN word NOT IN ({format_in_list(*values)}) THEN 0 {when_clauses} END"
        if values
        else "0"
    )
    polarity_sum = expr(
        f"aggregate(_words, 0L, (total, word) -> total + {polarity_sql})"
    )
    tokenized = sentences.withColumn("_words", ascii_words(col("sentence")))
    return tokenized.withColumn("sentiment", _clamp_sentiment(polarity_sum)).drop(
        "_words"
    )


def _score_by_join(sentences: DataFrame, lexicon: DataFrame) -> DataFrame:
    hashed = materialize(sentences.withColumn("_text", unhex(sha2("sentence", 256))))
    word = explode(ascii_words(col("sentence"))).alias("word")
    words = hashed.dropDuplicates(["_text"]).select("_text", word)
    polarity_sums = (
        lookup_join(words, lexicon, "word").groupBy("_text").agg(F.sum("polarity"))
    )
    scored = lookup_join(
        hashed, materialize(polarity_sums.toDF("_text", "_balance")), "_text", "left"
    )
    sentiment = _clamp_sentiment(coalesce("_balance", lit(0)))
    return scored.select(*sentences.columns, sentiment.alias("sentiment"))


def _clamp_sentiment(polarity_sum: Column) -> Column:
    return least(
        greatest(polarity_sum + NEUTRAL, lit(MOST_NEGATIVE)), lit(MOST_POSITIVE)
    )
