"""Synthetic corpora and brute-force reference implementations of the operators."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

EDGE_CASE_TEXTS = [None, "", " \t\r\n ", "one", "ÄÖ ü x\x00y 😀", "?!", "z" * 200_000]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "count",
    "size",
    "score",
    "label",
    "row",
    "place",
    "component_id",
    "item_id",
    "key",
)


def generate_text(rng: Random, num_words: int) -> str:
    """Generate text from synthetic words with a long-tailed frequency distribution."""
    syllables = ["ka", "lo", "mi", "ré", "tus", "ven", "or", "ish", "pla", "du"]
    lengths = (rng.randint(1, 4) for _ in range(num_words))
    return " ".join("".join(rng.choices(syllables, k=length)) for length in lengths)


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    """Apply up to `num_edits` random word substitutions, deletions or insertions to `text`."""
    words = text.split(" ")
    for _ in range(num_edits):
        pos = rng.randrange(len(words) or 1)
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named like the operators' internal columns, to expose name collisions."""
    return df.withColumns(
        {name: lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def shingle_set(text: str | None, width: int, bare: bool = False) -> frozenset:
    """Return the shingles of whitespace-delimited tokens, or of alphanumeric tokens if `bare`."""
    text = text or ""
    words = (
        re.findall(r"[^\W_]+", text.lower()) if bare else text.encode().lower().split()
    )
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + width]) for start in starts)


def reference_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst, *_ in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
