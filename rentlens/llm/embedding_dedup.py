"""Find near-duplicate embeddings by pruning pairs with binary codes and verifying the rest exactly.

Exact duplicates are collapsed first, and each distinct vector is quantised with `binary_codes`.
Bit-sampling LSH then buckets each label's vectors into cells of a few hundred, using enough hash
tables that a similar pair is very likely to collide in at least one. Skewed cells are split into
blocks, and each task processes a tile of one or two blocks. Large clusters of near-identical
vectors are handled as `cliques`, whose blocks are only compared with blocks of other vectors.

Tiles are screened using only the codes. A full embedding is shuffled to its tile only if it is in
a candidate pair, one whose upper confidence bound reaches the threshold. Those pairs are then
verified exactly. A tile emits a link count and one edge per vector, never the pairs themselves.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    first,
    greatest,
    lit,
    log2,
    posexplode,
    size,
    when,
)

from rentlens.llm.arrays import Ragged, to_matrix
from rentlens.llm.binary_codes import Codes, code_bits, random_rotation, l2_normalize
from rentlens.llm.cliques import assign_clique, find_centres
from rentlens.llm.corpus import fingerprint
from rentlens.operators.components import connected_components, compute_component_labels
from rentlens.operators.joins import lookup_join
from rentlens.workspace import materialize, short_lived_shuffles, stored_result

CELL_VECTORS = 256

_GROUP_KEYS = ("label", "dimensions")
_CELL_KEYS = (*_GROUP_KEYS, "table", "cell")
_TILE_KEYS = (*_CELL_KEYS, "low", "high")
_TILE_MEMBER_KEYS = (*_TILE_KEYS, "block", "clique", "key")
_VALID_VECTOR_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x != 0)"
    " AND forall(embedding, x -> abs(x) < double('Infinity'))"
)


@stored_result
def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-4,
    sigmas: float = 5.0,
    cell_vectors: int = CELL_VECTORS,
    seed: int = 0,
) -> DataFrame:
    """Link rows that share a label and have a cosine similarity of at least `threshold`.

    `embeddings` must have `vec_id`, `label` and `embedding` columns. Each output row has `n_links`
    (the number of rows it links to), `component_id` (the smallest `vec_id` in its connected
    component) and `kept` (whether it has that id). There are no false positives. A pair exactly at
    the threshold shares no cell with probability `miss_rate`, and is pruned if its estimate is more
    than `sigmas` standard deviations too low; more similar pairs are far less likely to be missed.

    A vector has no links if its label is null, or if it is null, empty, all zeros or has a null or
    non-finite element. Vectors of different lengths never link. Rows with a null `vec_id` are
    dropped; rows with a duplicate `vec_id` count as separate vectors in the same component.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("the threshold and the miss rate must lie between 0 and 1")
    search = _Search(threshold, miss_rate, sigmas, seed)
    key = when(expr(_VALID_VECTOR_FILTER), fingerprint("label", "embedding")).alias(
        "key"
    )
    rows = embeddings.select(col("vec_id").cast("long"), "label", "embedding", key)
    rows = rows.where("vec_id IS NOT NULL")
    with short_lived_shuffles(embeddings.sparkSession):
        vectors = _encode_distinct_vectors(rows, search, cell_vectors)
        codes = _assign_codes_to_cliques(vectors, threshold, 2 * cell_vectors)
        tiles = _tiles(codes, 2 * cell_vectors)
        candidates = _per_tile(
            tiles, search.screen, tiles.select(*_TILE_MEMBER_KEYS).schema.toDDL()
        )
        schema = "key struct<high: long, low: long>, links long, a long, b long"
        candidate_vectors = candidates.join(vectors.drop(*_GROUP_KEYS), "key")
        matches = materialize(_per_tile(candidate_vectors, search.verify, schema))

        link_counts = materialize(_count_links(codes, matches))
        with_counts = lookup_join(
            rows.select("vec_id", "key"), link_counts, "key", "left"
        )
        with_counts = materialize(with_counts.drop("key"))
        edges = with_counts.selectExpr("vec_id AS a", "first AS b").union(
            matches.select("a", "b")
        )
        components = connected_components(edges).toDF("vec_id", "component")
    return with_counts.join(components, "vec_id", "left").selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
        "coalesce(component, vec_id) = vec_id AS kept",
    )


def _encode_distinct_vectors(
    df: DataFrame, search: "_Search", cell_vectors: int
) -> DataFrame:
    """Deduplicate the vectors and materialise each with its `copies` count, `code` and `cells`."""
    grouped = df.where("key IS NOT NULL").groupBy("key", "label")
    distinct = grouped.agg(
        F.min("vec_id").alias("vec_id"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    distinct = materialize(distinct.withColumn("dimensions", size("embedding")))
    cell_bits = greatest(ceil(log2(count("*") / cell_vectors)), lit(0))
    groups = materialize(
        distinct.groupBy(*_GROUP_KEYS).agg(cell_bits.alias("cell_bits"))
    )
    index_udf = arrow_udf(
        search.index, f"struct<code: {Codes.SPARK_TYPE}, cells: array<long>>"
    )
    with_bits = lookup_join(distinct, groups, _GROUP_KEYS)
    encoded = with_bits.select(
        *distinct.columns, index_udf("embedding", "cell_bits").alias("index")
    )
    return materialize(encoded.select(*distinct.columns, "index.*"))


def _assign_codes_to_cliques(
    vectors: DataFrame, threshold: float, size_threshold: int
) -> DataFrame:
    """Replace each vector's embedding with its `clique` id, or null if it is in no clique."""
    in_first_table = vectors.withColumn("cell", col("cells")[0])
    centres = find_centres(
        in_first_table, (*_GROUP_KEYS, "cell"), threshold, size_threshold
    )
    if not centres:
        return vectors.drop("embedding").withColumn("clique", lit(None).cast("long"))
    with_cliques = vectors.withColumn("clique", assign_clique(centres, threshold))
    return materialize(with_cliques.drop("embedding"))


def _tiles(codes: DataFrame, block_size: int) -> DataFrame:
    """Return one row per vector and tile; a tile pairs blocks `low` and `high` of a cell."""
    bucketed = codes.select("*", posexplode("cells").alias("table", "cell"))
    with_block_counts = lookup_join(
        bucketed,
        materialize(_find_skewed_cells(bucketed, block_size)),
        _CELL_KEYS,
        "left",
    )
    salted = with_block_counts.fillna({"loose": 1, "tight": 0}).selectExpr(
        "*",
        "if(clique = main, loose + pmod(key.low, tight), pmod(key.low, loose)) AS block",
        "if(clique = main, loose, loose + tight) AS others",
    )
    paired = salted.where("others > 0").selectExpr(
        "*", "explode(sequence(0, others - 1)) AS other"
    )
    tile_exprs = "least(block, other) AS low", "greatest(block, other) AS high"
    return paired.selectExpr("*", *tile_exprs).select(
        *_TILE_MEMBER_KEYS, "code", "cells"
    )


def _find_skewed_cells(bucketed: DataFrame, block_size: int) -> DataFrame:
    """Return the cells that exceed `block_size`, with their block counts.

    `tight` counts the blocks for the cell's largest clique (`main`), `loose` those for the rest.
    """
    largest = expr(
        "max(struct(count, clique)) FILTER (WHERE clique IS NOT NULL) AS largest"
    )
    clique_sizes = bucketed.groupBy(*_CELL_KEYS, "clique").count()
    cells = clique_sizes.groupBy(*_CELL_KEYS).agg(F.sum("count").alias("size"), largest)
    return cells.where(f"size > {block_size}").selectExpr(
        *_CELL_KEYS,
        "largest.clique AS main",
        f"ceil(coalesce(largest.count, 0) / {block_size}) AS tight",
        f"ceil((size - coalesce(largest.count, 0)) / {block_size}) AS loose",
    )


def _count_links(codes: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each `key`'s total `n_links` and `first`, the lowest id in its copies and clique."""
    by_clique = codes.where("clique IS NOT NULL").groupBy("label", "clique")
    cliques = by_clique.agg(
        F.min("vec_id").alias("lowest"), F.sum("copies").alias("members")
    )
    with_clique_stats = lookup_join(
        codes, materialize(cliques), ("label", "clique"), "left"
    )
    external_links = matches.groupBy("key").agg(F.sum("links").alias("links"))
    return with_clique_stats.join(external_links, "key", "left").selectExpr(
        "key",
        "coalesce(lowest, vec_id) AS first",
        "coalesce(members, copies) - 1 + coalesce(links, 0) AS n_links",
    )


def _per_tile(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    return df.groupBy(*_TILE_KEYS).applyInArrow(lambda tile: func(tile), schema)


def required_hash_tables(
    threshold: float, num_bits: int, cell_bits: int, miss_rate: float
) -> int:
    """Return the number of LSH tables needed to meet `miss_rate` for a pair at the threshold."""
    # Each bit differs with probability angle / pi; build the binomial PMF of the Hamming distance.
    flip_prob = math.acos(threshold) / math.pi
    pmf = np.ones(1)
    for _ in range(num_bits):
        pmf = np.convolve(pmf, [1 - flip_prob, flip_prob])
    miss_prob = 1 - (1 - np.arange(num_bits + 1) / num_bits) ** cell_bits
    num_tables = 1
    while pmf @ miss_prob**num_tables > miss_rate:
        num_tables += 1
    return num_tables


@dataclass(frozen=True)
class _Search:
    """Executor-side search logic. All tasks derive the same rotations and LSH bits from `seed`."""

    threshold: float
    miss_rate: float
    sigmas: float
    seed: int
    drawn: dict = field(default_factory=dict, compare=False)

    def index(self, embeddings: pa.Array, cell_bits: pa.Array) -> pa.Array:
        """Compute each vector's binary code and its cell in every hash table."""
        group_keys = np.column_stack([embeddings.value_lengths(), cell_bits])
        row_indices, indexed = [], []
        for dimensions, bits in np.unique(group_keys, axis=0).tolist():
            row_indices.append(
                np.flatnonzero((group_keys == (dimensions, bits)).all(axis=1))
            )
            rotation = self._once(random_rotation, dimensions, self.seed)
            codes = Codes.encode(to_matrix(embeddings.take(row_indices[-1])), rotation)
            tables = self._once(self._draw_tables, code_bits(dimensions), bits)
            powers = 2 ** np.arange(bits)
            cells = np.column_stack(
                [codes.signs[:, positions] @ powers for positions in tables]
            )
            cell_lists = Ragged.of_sizes(
                cells.ravel(), [len(tables)] * len(cells)
            ).to_arrow()
            indexed.append(
                pa.StructArray.from_arrays(
                    [codes.to_arrow(), cell_lists], ["code", "cells"]
                )
            )
        return pa.concat_arrays(indexed).take(np.argsort(np.concatenate(row_indices)))

    def screen(self, tile: pa.Table) -> pa.Table:
        """Return the keys of the tile's vectors that are in at least one candidate pair."""
        return tile.select(_TILE_MEMBER_KEYS).take(np.unique(self._undecided(tile)))

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return each linked vector's verified link count and an edge to its tile-local root."""
        pairs = self._undecided(tile)
        normalized = l2_normalize(to_matrix(tile["embedding"].combine_chunks()))
        pairs = pairs[:, (normalized @ normalized.T)[tuple(pairs)] >= self.threshold]
        ids = np.array(tile["vec_id"])
        link_counts = np.zeros(len(normalized), np.int64)
        np.add.at(
            link_counts, pairs.ravel(), np.array(tile["copies"])[pairs[::-1].ravel()]
        )
        edges = {"a": ids, "b": ids[compute_component_labels(len(ids), pairs)]}
        return pa.table({"key": tile["key"], "links": link_counts, **edges}).filter(
            link_counts > 0
        )

    def _undecided(self, tile: pa.Table) -> np.ndarray:
        """Return the 2 x n row indices of this tile's pairs that may reach the threshold.

        A pair is assigned to the tile of its two blocks in the first hash table where it collides.
        Pairs within a clique are not assigned to any tile.
        """
        dimensions, table = (tile[name][0].as_py() for name in ("dimensions", "table"))
        codes = Codes.of_arrow(tile["code"].combine_chunks())
        estimates = codes.estimates(self._once(random_rotation, dimensions, self.seed))
        is_candidate = (
            estimates + codes.error_bounds(self.threshold, self.sigmas)
            >= self.threshold
        )
        pairs = np.array(np.nonzero(np.triu(is_candidate & is_candidate.T, 1)))
        # Null clique ids become NaN, and NaN != NaN, so pairs outside all cliques pass the filter.
        must_differ = [
            np.array(tile["clique"]),
            *to_matrix(tile["cells"].combine_chunks()).T[:table],
        ]
        if tile["low"][0] != tile["high"][0]:
            must_differ.append(np.array(tile["block"]))
        for group_ids in must_differ:
            pairs = pairs[:, group_ids[pairs[0]] != group_ids[pairs[1]]]
        return pairs

    def _draw_tables(self, num_bits: int, cell_bits: int) -> np.ndarray:
        num_tables = required_hash_tables(
            self.threshold, num_bits, cell_bits, self.miss_rate
        )
        rng = np.random.default_rng([self.seed, num_bits, cell_bits])
        return np.array(
            [rng.choice(num_bits, cell_bits, replace=False) for _ in range(num_tables)]
        )

    def _once(self, func: Callable, *args: int) -> np.ndarray:
        if (cache_key := (func.__name__, args)) not in self.drawn:
            self.drawn[cache_key] = func(*args)
        return self.drawn[cache_key]
