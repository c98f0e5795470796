"""Removes runs of lines that the corpus has shown before, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_size,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rentlens.llm.corpus import fingerprint, select_texts
from rentlens.operators.joins import lookup_join
from rentlens.workspace import materialize, stored_result

_WHITESPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Each row's `doc_id`, its `text` without repeats, its `n_lines` and the `n_removed` of them.

    A window is a run of `window` lines, not counting blank ones, compared without the white space
    around each line. Its first occurrence, by `doc_id` and then by line, stays. Every later one,
    in the same document too, loses its lines together with the blank lines between them.

    A null text stays null and has no lines. A row without `doc_id` is returned as it is. Rows that
    agree in `doc_id` and text are the same document and get the same result; different texts
    under one `doc_id` are ordered by their hash.
    """
    rows = select_texts(docs).select("*", xxhash64("text").alias("version"))
    # The cuts grow with the corpus, so they are not broadcast; a hash join spares sorting texts.
    marked = rows.join(
        _find_repeated_ranges(rows, window).hint("shuffle_hash"),
        ["doc_id", "version"],
        "left",
    )
    lines = marked.select("doc_id", "text", "cuts", split("text", "\n").alias("lines"))
    removed = aggregate("cuts", lit(0), lambda total, cut: total + cut.end - cut.start)
    return lines.select(
        "doc_id",
        when(isnull("cuts"), col("text")).otherwise(_remaining_text()).alias("text"),
        coalesce(array_size("lines"), lit(0)).cast("long").alias("n_lines"),
        coalesce(removed, lit(0)).cast("long").alias("n_removed"),
    )


@stored_result
def _find_repeated_ranges(rows: DataFrame, window: int) -> DataFrame:
    """The `cuts` of each text that has any: disjoint ranges of line numbers, in order."""
    windows = materialize(_windows(rows.where("doc_id IS NOT NULL"), window))
    place = struct("doc_id", "version", "start")
    seen = windows.groupBy("high", "low").agg(
        F.min(place).alias("first"), F.count("*").alias("n")
    )
    repeated = materialize(seen.where("n > 1").drop("n"))
    later = lookup_join(windows, repeated, ["high", "low"]).where(place > col("first"))
    # A list has at most one entry for each line of its own text.
    covered = sort_array(collect_set(struct("start", "end"))).alias("covered")
    per_text = later.groupBy("doc_id", "version").agg(covered)
    return per_text.select("doc_id", "version", _merged(col("covered")).alias("cuts"))


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """A row per window with its hash (`high`, `low`) and its lines, from `start` up to `end`."""
    bare = transform(split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE)))
    hashed = transform(
        bare,
        lambda line, number: when(
            line != "", struct(number.alias("number"), fingerprint(line).alias("hash"))
        ),
    )
    filled = rows.select("doc_id", "version", array_compact(hashed).alias("lines"))
    count = greatest(array_size("lines") - (window - 1), lit(0))
    shifted = [
        F.slice("lines", at + 1, count).alias(f"line{at}") for at in range(window)
    ]
    runs = filled.select("doc_id", "version", inline(arrays_zip(*shifted)))
    whole = fingerprint(*(f"line{at}.hash" for at in range(window)))
    return runs.select(
        "doc_id",
        "version",
        whole.high.alias("high"),
        whole.low.alias("low"),
        col("line0.number").alias("start"),
        (col(f"line{window - 1}.number") + 1).alias("end"),
    )


def _merged(covered: Column) -> Column:
    """Join the ranges that touch or overlap; their starts ascend, and so do their ends."""

    def gap(earlier: Column, later: Column) -> Column:
        return coalesce(earlier.end < later.start, lit(True))

    opening = F.filter(covered, lambda span, at: gap(get(covered, at - 1), span))
    closing = F.filter(covered, lambda span, at: gap(span, get(covered, at + 1)))
    return zip_with(
        opening, closing, lambda first, last: first.withField("end", last.end)
    )


def _remaining_text() -> Column:
    """The text of the `lines` before, between and after the `cuts`."""
    starts = array_prepend(col("cuts.end"), 0)
    ends = array_append(col("cuts.start"), array_size("lines"))
    pieces = zip_with(
        starts, ends, lambda start, end: F.slice("lines", start + 1, end - start)
    )
    return array_join(flatten(pieces), "\n")
