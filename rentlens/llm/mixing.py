"""Mixes sources to target weights using weighted fair queueing.

Each source queues its documents in shuffled order and restarts when exhausted. A document's virtual
finish time is its source's cumulative word count through that document, divided by the source's
target. Sorting all queues by finish time interleaves them, so every contiguous range of the mix has
the target proportions. The mix is truncated at the word budget.

Words are delimited by ASCII whitespace. Null or blank text has size 0 and is never sampled. A null
`source` is treated as a regular source. Rows with a null `doc_id` are dropped, and rows sharing a
`doc_id` are deduplicated to the one with the lowest hash.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from rentlens.llm.corpus import deduplicate_by_doc_id, apply_text_udf
from rentlens.llm.words import spaced_words
from rentlens.operators.joins import lookup_join
from rentlens.operators.ordered import ordered
from rentlens.workspace import materialize, materialize_counted, stored_result


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. It stores no text; `take` and `turns` join it back in.

    `schedule` has one row each time a document is sampled: `doc_id`, `size`, zero-based `epoch`,
    virtual `finish` time, and its starting `offset` in the mix, in words.
    """

    sizes: DataFrame
    targets: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `size`, `source_size`, source `target` and words `taken`."""
        sampled = self.schedule.groupBy("doc_id").agg(F.sum("size").alias("taken"))
        joined = lookup_join(self.sizes, self.targets, "queue").join(
            sampled, "doc_id", "left"
        )
        metrics = "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        return joined.selectExpr("doc_id", *metrics, "queue.source")

    def take(self, docs: DataFrame) -> DataFrame:
        """Return the rows of `docs`, each repeated as often as it is sampled, in arbitrary order."""
        counts = self.schedule.groupBy("doc_id").count()
        deduped = deduplicate_by_doc_id(docs, _lot()).select(
            "doc_id", struct("*").alias("row")
        )
        copies = deduped.join(counts, "doc_id").select(
            "row", expr("explode(sequence(1, count))")
        )
        return copies.select("row.*")

    def turns(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id`, `text`, `epoch` and `offset` of every schedule entry.

        Sorting by `offset`, which `token_files.write_tokens` supports, gives the interleaved mix.
        """
        deduped = deduplicate_by_doc_id(docs.select("doc_id", "source", "text"), _lot())
        return self.schedule.join(deduped, "doc_id").select(
            "doc_id", "text", "epoch", "offset"
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `share` times the word count of `docs`, using `weights` (`source`, `weight`).

    The budget is allocated by weight; sources without a positive weight get nothing. Each target is
    capped at `max_epochs` times its source's size, and the excess is redistributed by weight.
    Only whole documents are sampled: the mix never exceeds the budget, and each source misses its
    target by less than one of its documents. The result is deterministic for a given `seed`.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    sizes, total_words = materialize_counted(_sizes(docs), col("size"))
    budget = round(share * total_words)
    targets = _allocate_budget(sizes, weights, budget, max_epochs)
    return MixPlan(sizes, targets, _build_schedule(sizes, targets, budget, seed))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    numbered = ordered(sources, [], ["unnamed", "source"]).with_position("place").rows
    weight = lit([float(weight) for weight in cycle])[(col("place") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("queue")


def _lot() -> Column:
    return xxhash64("source", "text")


def _sizes(docs: DataFrame) -> DataFrame:
    n_words = apply_text_udf(
        lambda texts: pa.array(spaced_words(texts).starts.sizes), "long", "text"
    )
    row = struct(_lot().alias("lot"), _source_join_key(), n_words.alias("size")).alias(
        "row"
    )
    rows = docs.where("doc_id IS NOT NULL").select(col("doc_id").cast("long"), row)
    deduped = rows.groupBy("doc_id").agg(F.min("row").alias("row"))
    return deduped.select("doc_id", "row.queue", "row.size")


@stored_result
def _allocate_budget(
    sizes: DataFrame, weights: DataFrame, budget: int, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit weight, up to each source's cap.

    Sources saturate in order of cap / weight. Each yields a candidate level that would exhaust the
    budget if only the preceding sources were saturated. The maximum is the correct level.
    """
    totals = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    max_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    valid_weights = max_weights.where("weight > 0 AND weight < double('Infinity')")
    capped = totals.withColumn("cap", col("source_size") * max_epochs)
    sources = materialize(capped.join(valid_weights, "queue", "left"))
    weighted = sources.where("weight > 0").withColumn("full_at", expr("cap / weight"))
    # Sum in reverse saturation order so small weights are not lost to rounding in large sums.
    ranked = ordered(
        weighted.withColumn("order", -col("full_at")), [], ["order", "queue"]
    )
    ranked = ranked.with_sums(col("cap"), "later_caps", "caps").with_sums(
        col("weight"), "later"
    )
    candidate_level = expr(f"({budget} - (caps - later_caps - cap)) / (weight + later)")
    level = ranked.rows.agg(F.max(candidate_level)).first()[0] or 0.0
    target = least(col("cap"), coalesce("weight", lit(0.0)) * level)
    return sources.select("queue", "source_size", target.alias("target"))


@stored_result
def _build_schedule(
    sizes: DataFrame, targets: DataFrame, budget: int, seed: int
) -> DataFrame:
    """Build the schedule with range-partitioned running sums, so no source has to fit one task."""
    shuffled = sizes.where("size > 0").withColumn("lot", xxhash64(lit(seed), "doc_id"))
    queues = ordered(
        lookup_join(shuffled, targets, "queue"), ["queue"], ["lot", "doc_id"]
    )
    # Stop sampling a source once it reaches its target.
    sampled = queues.with_sums(col("size"), "before").rows.where("before < target")
    epochs = (
        "explode(sequence(0, int(ceil((target - before) / source_size)) - 1)) AS epoch"
    )
    finish_time = "(epoch * source_size + before + size) / target AS finish"
    entries = sampled.selectExpr("*", epochs).selectExpr(
        "doc_id", "size", "epoch", finish_time
    )
    merged = ordered(entries, [], ["finish", "doc_id", "epoch"]).with_sums(
        col("size"), "offset"
    )
    return merged.rows.where(col("offset") + col("size") <= budget)
