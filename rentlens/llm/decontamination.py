"""Detect documents contaminated with benchmark test items.

An item's containment in a document is the fraction of its distinct word shingles that appear
anywhere in that document. Words are lowercased runs of letters and digits, so markup, case and
punctuation do not prevent a match. An item shorter than one shingle only matches a document
consisting of exactly those words. A text that is null or has no words matches nothing.

MinHash estimates Jaccard similarity, which is close to 0 for a short item in a long document.
Items are therefore partitioned by size, as in LSH Ensemble (Zhu et al., 2016). For each partition,
a document is sketched in segments as long as the partition's maximum item size. This turns the
containment threshold into a lower bound on the probability that some segment shares the item's
MinHash value, which determines how many hits a candidate needs. Candidates are then verified
exactly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, octet_length, struct

from rentlens.llm.arrays import Ragged, find_sorted, concat_ranges, run_starts, mix64
from rentlens.llm.corpus import select_texts_with_id, map_texts
from rentlens.llm.words import bare_words, chunk_slices, shingles
from rentlens.operators.ordered import ordered
from rentlens.workspace import materialize, stored_result

INDEX_BYTES = 16 << 20
# Index memory used by one item's sketch, expressed as the equivalent number of text bytes.
_SKETCH_OVERHEAD_BYTES = 256
_NUM_HASHES = 64
_MULTIPLIERS = mix64(np.arange(_NUM_HASHES)).astype(np.uint32) | np.uint32(1)
_FILTER_SLOTS_PER_ITEM = 8
_LEAST_FILTER_SLOTS = 1 << 14


@stored_result
def find_items(
    docs: DataFrame,
    items: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the (`doc_id`, `item_id`) pairs whose `containment` is at least `threshold`.

    `items` must have `item_id` and `text` columns. The false negative probability per pair is at
    most `miss_rate`, provided 64 hash functions suffice (a threshold of 0.6 or more). Rows with a
    null id are dropped, and duplicate ids resolve to their highest containment.

    Items are indexed in blocks of `index_bytes`, and the documents are scanned once per block.
    This bounds the broadcast size and avoids shuffling the corpus.
    """
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, containment double"
    block_matches = [spark.createDataFrame([], schema)]
    for block in _collect_item_blocks(items, index_bytes):
        index = ItemIndex.build(block, width, threshold, miss_rate)
        block_matches.append(
            materialize(map_texts(select_texts_with_id(docs), index.search, schema))
        )
    pairs = reduce(DataFrame.unionByName, block_matches).groupBy("doc_id", "item_id")
    return pairs.agg(F.max("containment").alias("containment"))


def compute_contamination(docs: DataFrame, items: DataFrame, **kwargs) -> DataFrame:
    """Summarise contamination with one row per `doc_id`, passing `kwargs` to `find_items`.

    Each row has a `contaminated` flag, the match count `n_items`, and the `item_id` with the
    highest `containment` (ties go to the smallest id). The last two are null for a clean document.
    """
    best_item_id = min_by("item_id", struct(-col("containment"), "item_id"))
    matches_by_doc = find_items(docs, items, **kwargs).groupBy("doc_id")
    match_stats = matches_by_doc.agg(
        count("*").alias("n_items"),
        best_item_id.alias("item_id"),
        F.max("containment").alias("containment"),
    )
    all_docs = (
        select_texts_with_id(docs)
        .select("doc_id")
        .distinct()
        .join(match_stats, "doc_id", "left")
    )
    summary_exprs = (
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
    )
    return all_docs.selectExpr("doc_id", *summary_exprs, "item_id", "containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, **kwargs) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is null or is matched by `find_items`."""
    matches = find_items(docs, items, **kwargs)
    return docs.where(docs.doc_id.isNotNull()).join(
        matches, docs.doc_id == matches.doc_id, "anti"
    )


@dataclass(frozen=True)
class ItemIndex:
    """Inverted MinHash index and shingle sets for a block of items.

    Partition p holds items with at most 2 ** p shingles. Each of the ascending `keys` encodes a
    hash function, a partition and a MinHash value; `holders` stores its posting list of items.
    `maybe_held` is a bitmap per hash function that rejects most absent values by their low bits.
    """

    width: int
    threshold: float
    item_ids: np.ndarray
    sets: Ragged
    partitions: tuple[int, ...]
    least_hits: np.ndarray
    keys: np.ndarray
    holders: Ragged
    maybe_held: np.ndarray

    @classmethod
    def build(
        cls, items: pa.Table, width: int, threshold: float, miss_rate: float
    ) -> "ItemIndex":
        """Build an index from `items` (`item_id`, `text`), skipping those with no words."""
        texts = items["text"].combine_chunks()
        arrays = [
            _shingles(texts[chunk], width).distinct().to_arrow()
            for chunk in chunk_slices(texts)
        ]
        sets = Ragged.of_arrow(pa.concat_arrays(arrays).view(pa.list_(pa.uint64())))
        non_empty_rows = np.flatnonzero(sets.sizes)
        sets = sets.take(non_empty_rows)
        partition = np.ceil(np.log2(sets.sizes)).astype(np.int64)
        num_slots = max(
            _LEAST_FILTER_SLOTS, 1 << (_FILTER_SLOTS_PER_ITEM * len(sets)).bit_length()
        )
        bitmaps = np.zeros((_NUM_HASHES, num_slots), bool)
        keys = np.empty((_NUM_HASHES, len(sets)), np.int64)
        shingle_hashes = sets.values.astype(np.uint32)
        for hash_index, multiplier in enumerate(_MULTIPLIERS):
            minhashes = np.minimum.reduceat(
                shingle_hashes * multiplier, sets.bounds[:-1]
            )
            bitmaps[hash_index, minhashes & (num_slots - 1)] = True
            keys[hash_index] = _index_key(hash_index, partition, minhashes)
        order = np.argsort(keys, axis=None)
        starts = np.flatnonzero(run_starts(keys.flat[order]))
        return cls(
            width=width,
            threshold=threshold,
            item_ids=items["item_id"].to_numpy()[non_empty_rows],
            sets=sets,
            partitions=tuple(np.unique(partition).tolist()),
            least_hits=_min_required_hits(
                threshold * sets.sizes / (sets.sizes + 2**partition), miss_rate
            ),
            keys=keys.flat[order[starts]],
            holders=Ragged(
                (order % len(sets)).astype(np.int32), np.append(starts, keys.size)
            ),
            maybe_held=bitmaps,
        )

    def search(self, docs: pa.RecordBatch) -> dict:
        """Return `doc_id`, `item_id` and `containment` columns for the items found in `docs`."""
        doc_shingles = _shingles(docs["text"], self.width)
        rows, items, scores = [], [], []
        for row, candidates in self.candidates(doc_shingles):
            sets = self.sets.take(candidates)
            containment = (
                sets.sums(find_sorted(np.sort(doc_shingles[row]), sets.values)[0])
                / sets.sizes
            )
            is_match = containment >= self.threshold
            rows.extend([row] * is_match.sum())
            items.extend(candidates[is_match])
            scores.extend(containment[is_match])
        to_indices = partial(np.array, dtype=np.int64)
        return {
            "doc_id": docs["doc_id"].take(to_indices(rows)),
            "item_id": self.item_ids[to_indices(items)],
            "containment": np.array(scores),
        }

    def candidates(self, doc_shingles: Ragged) -> Iterator[tuple[int, np.ndarray]]:
        """Yield document row indices, each with the items that have enough MinHash hits."""
        if not self.partitions:
            return
        rows, keys = [], []
        for hash_index, partition, segment_rows, minhashes in _segment_minhashes(
            doc_shingles, self.partitions
        ):
            bitmap = self.maybe_held[hash_index]
            possible_hits = np.flatnonzero(bitmap.take(minhashes & (len(bitmap) - 1)))
            rows.append(segment_rows[possible_hits])
            keys.append(_index_key(hash_index, partition, minhashes[possible_hits]))
        found, key_indices = find_sorted(self.keys, np.concatenate(keys))
        hits = np.unique(np.concatenate(rows)[found] * len(self.keys) + key_indices)
        rows, key_indices = np.divmod(hits, len(self.keys))
        starts = np.flatnonzero(run_starts(rows))
        for row, row_hits in zip(
            rows[starts], Ragged(key_indices, np.append(starts, len(hits)))
        ):
            items, hit_counts = np.unique(
                self.holders.take(row_hits).values, return_counts=True
            )
            yield row, items[hit_counts >= self.least_hits[items]]


def _collect_item_blocks(items: DataFrame, index_bytes: int) -> Iterator[pa.Table]:
    """Collect items to the driver one block at a time, each at most `index_bytes` plus one item."""
    rows = items.select(
        col("item_id").cast("long"), col("text").cast("string")
    ).dropna()
    sorted_items = ordered(rows.distinct(), [], ["item_id", "text"])
    with_offsets = sorted_items.with_sums(
        octet_length("text") + _SKETCH_OVERHEAD_BYTES, "before"
    ).rows
    max_offset = with_offsets.agg(F.max("before")).first()[0]
    for start in range(0, 0 if max_offset is None else max_offset + 1, index_bytes):
        block = with_offsets.where(
            col("before").between(start, start + index_bytes - 1)
        ).toArrow()
        if block.num_rows:
            yield block


def _shingles(texts: pa.Array, width: int) -> Ragged:
    return shingles(bare_words(texts).hashes(), width)


def _index_key(
    hash_index: int, partition: np.ndarray | int, minhashes: np.ndarray
) -> np.ndarray:
    return ((partition * _NUM_HASHES + hash_index) << 32) + minhashes.astype(np.int64)


def _min_required_hits(hit_prob: np.ndarray, miss_rate: float) -> np.ndarray:
    """Return the highest hit cutoff (at least 1) that meets `miss_rate` at `hit_prob` per hash."""
    cdf = np.zeros(len(hit_prob))
    min_hits = np.zeros(len(hit_prob), np.int64)
    for hits in range(_NUM_HASHES):
        cdf += (
            float(comb(_NUM_HASHES, hits))
            * hit_prob**hits
            * (1 - hit_prob) ** (_NUM_HASHES - hits)
        )
        min_hits += cdf <= miss_rate
    return np.maximum(min_hits, 1)


def _segment_minhashes(
    doc_shingles: Ragged, partitions: tuple[int, ...]
) -> Iterator[tuple]:
    """Yield every segment's row index and MinHash value, per hash function and partition.

    Longer segments are built from shorter ones, so only the shortest need to read the shingles.
    """
    layouts, level = [], doc_shingles
    for log2_length in np.diff(partitions, prepend=0).tolist():
        indices, level = _split_segments(level, 2**log2_length)
        layouts.append((indices, level.owners))
    base_segments = doc_shingles.values.astype(np.uint32)[layouts[0][0]]
    for hash_index, multiplier in enumerate(_MULTIPLIERS):
        minhashes = None
        for partition, (indices, segment_rows) in zip(partitions, layouts, strict=True):
            minhashes = (
                base_segments * multiplier if minhashes is None else minhashes[indices]
            ).min(axis=0)
            yield hash_index, partition, segment_rows, minhashes


def _split_segments(rows: Ragged, length: int) -> tuple[np.ndarray, Ragged]:
    """Return an index matrix with one column per segment, and each row's segment start offsets.

    Segments shorter than `length` are padded by repeating their last index.
    """
    counts = -(-rows.sizes // length)
    starts = np.repeat(rows.bounds[:-1], counts) + length * concat_ranges(0, counts)
    indices = np.minimum(
        starts + np.arange(length)[:, None], np.repeat(rows.bounds[1:], counts) - 1
    )
    return indices, Ragged.of_sizes(starts, counts)
