"""Detect cliques of near-duplicate vectors so that their pairwise comparisons can be skipped.

Two vectors within half the threshold angle of the same centre are within the threshold angle of
each other. Link counts inside such a clique follow from its size, so even a cluster holding a
third of all rows takes linear time. Centres are estimated from a small sample of each oversized
LSH cell. A poor or missing centre only adds comparisons; it never changes the resulting links.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, desc, pmod, xxhash64

from rentlens.llm.arrays import to_matrix
from rentlens.llm.binary_codes import l2_normalize
from rentlens.operators.joins import lookup_join
from rentlens.workspace import materialize_counted

MAX_CENTRES = 256

_NUM_WITNESSES = 64
# Tolerance well above the rounding error of a double-precision cosine similarity.
_MARGIN = 1e-9


def find_centres(
    vectors: DataFrame,
    cell_keys: Sequence[str],
    threshold: float,
    crowd: int,
    limit: int = MAX_CENTRES,
) -> list[np.ndarray]:
    """Return unit-length centres of up to `limit` clusters of over `crowd` rows, largest first.

    Each `embedding` must be finite and non-zero, and those in the same cell must have equal length.
    """
    large_cells, num_cells = materialize_counted(
        vectors.groupBy(*cell_keys).count().where(f"count > {crowd}")
    )
    if not num_cells:
        return []
    members = lookup_join(
        vectors.select(*cell_keys, "embedding"), large_cells, cell_keys
    )
    sampled = members.where(pmod(xxhash64("embedding"), "count") < _NUM_WITNESSES)
    clusters = sampled.groupBy(*cell_keys).applyInArrow(
        lambda sample: _find_largest_cluster(sample, threshold),
        "members double, centre array<double>",
    )
    largest = (
        clusters.where(f"members > {crowd}")
        .orderBy(desc("members"), "centre")
        .limit(limit)
    )
    return [np.array(row.centre) for row in largest.collect()]


def assign_clique(centres: Sequence[np.ndarray], threshold: float) -> Column:
    """Map `embedding` to the index of the first centre within half the threshold angle, or null."""
    min_cosine = math.cos(math.acos(threshold) / 2) + _MARGIN
    centre_lengths = np.array([len(centre) for centre in centres])

    def find_clique_ids(embeddings: pa.Array) -> pa.Array:
        clique_ids = np.full(len(embeddings), -1)
        lengths = np.array(embeddings.value_lengths())
        for length in np.intersect1d(lengths, centre_lengths):
            rows, centre_ids = (
                np.flatnonzero(x == length) for x in (lengths, centre_lengths)
            )
            normalized = l2_normalize(to_matrix(embeddings.take(rows)))
            is_close = (
                normalized @ np.column_stack([centres[i] for i in centre_ids])
                >= min_cosine
            )
            clique_ids[rows] = np.where(
                is_close.any(axis=1), centre_ids[is_close.argmax(axis=1)], -1
            )
        return pa.array(clique_ids, mask=clique_ids < 0)

    return arrow_udf(find_clique_ids, "long")("embedding")


def _find_largest_cluster(sample: pa.Table, threshold: float) -> pa.Table:
    """Estimate the centre and size of the cluster around the highest-degree sampled vector."""
    normalized = l2_normalize(to_matrix(sample["embedding"].combine_chunks()))
    adjacency = normalized @ normalized.T >= threshold - _MARGIN
    in_cluster = adjacency[adjacency.sum(axis=1).argmax()]
    centre = l2_normalize(normalized[in_cluster].sum(axis=0, keepdims=True))
    estimated_size = in_cluster.mean() * sample["count"][0].as_py()
    return pa.table({"members": [estimated_size], "centre": centre.tolist()})
