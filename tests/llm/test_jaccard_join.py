"""Tests that the PartEnum similarity join matches a brute-force comparison of all pairs."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rentlens.llm import jaccard_join
from rentlens.llm.arrays import Ragged
from rentlens.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from rentlens.llm.partenum import PartEnum
from rentlens.workspace import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    shingle_set,
    reference_components,
)
from tests.support import assert_same_rows, collect_sorted_rows, count_shuffled_rows


def corpus() -> list[tuple]:
    rng = Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two\twords",
        "two words ",
        "ÉA",
        "éa",
    ]
    for length in (6, 12, 30, 60, 200, 900):
        original = generate_text(rng, length)
        texts += [
            original,
            *(
                apply_random_edits(rng, original, n * length // 100 + 1)
                for n in range(5)
            ),
        ]
    base_text, boilerplate, edited_text = (generate_text(rng, 100) for _ in range(3))
    texts += [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(120)]
    texts += [
        f"{generate_text(rng, rng.randint(3, 40))} {boilerplate}" for _ in range(60)
    ]
    for _ in range(25):
        texts.append(edited_text := apply_random_edits(rng, edited_text, 2))
    return list(zip(rng.sample(range(-500, 2**40), len(texts)), texts, strict=True))


def all_links(sets: dict, threshold: float) -> list[tuple]:
    pairs = ((a, b) for a, b in combinations(sorted(sets), 2) if sets[a] and sets[b])
    scored_pairs = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored_pairs
        if jaccard >= Fraction(str(threshold))
    ]


def signatures(threshold: float, sets: list[np.ndarray]) -> list[set]:
    rows = Ragged.of_sizes(np.concatenate(sets), [len(items) for items in sets])
    return [set(row.tolist()) for row in PartEnum(threshold).signatures(rows)]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 0.95, 1.0])
def test_sets_at_threshold_share_a_signature(threshold):
    rng, sets = np.random.default_rng(0), []
    for union_size in [*range(1, 300)] * 8 + [*range(300, 3000, 13)]:
        items = rng.integers(0, 2**64, union_size, np.uint64)
        diff_size = int(union_size * (1 - Fraction(str(threshold))))
        left_only_size = rng.choice([0, diff_size // 2, diff_size])
        sets += items[: union_size - diff_size + left_only_size], items[left_only_size:]
    signature_sets = signatures(threshold, sets)
    assert all(
        left & right
        for left, right in zip(signature_sets[::2], signature_sets[1::2], strict=True)
    )


def test_every_subset_at_threshold_shares_a_signature_with_full_set():
    items = np.random.default_rng(1).integers(0, 2**64, 20, np.uint64)
    subsets = [np.delete(items, removed) for removed in combinations(range(20), 4)]
    full_signatures, *subset_signatures = signatures(0.8, [items, *subsets])
    assert all(full_signatures & sigs for sigs in subset_signatures)


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(2)
    sets = [rng.integers(0, 2**64, size, np.uint64) for size in [*range(700)] * 3]
    assert (
        max(Counter(sig for sigs in signatures(0.8, sets) for sig in sigs).values())
        == 1
    )


def test_groups_match_brute_force_across_many_small_blocks(large):
    rows = corpus()
    sets = {doc_id: shingle_set(text, 4) for doc_id, text in rows}
    component = reference_components(sets, all_links(sets, 0.85))
    docs_df = documents(large, [*rows, *rows[40:60], (None, rows[-1][1])])
    groups_df = near_duplicate_groups(
        docs_df, width=4, threshold=0.85, block_shingles=1000
    )
    assert_same_rows(
        groups_df, [(doc_id, len(sets[doc_id]), component[doc_id]) for doc_id in sets]
    )


def test_pairs_match_brute_force_between_distinct_sets(spark):
    rows = sorted(corpus(), key=lambda row: row[0])
    first_id_by_set, duplicate_pairs = {}, []
    for doc_id, text in rows:
        shingles = shingle_set(text, 5)
        if first_id_by_set.setdefault(shingles, doc_id) != doc_id and shingles:
            duplicate_pairs.append((first_id_by_set[shingles], doc_id, 1.0))
    edges = all_links(
        {doc_id: shingles for shingles, doc_id in first_id_by_set.items()}, 0.8
    )
    assert_same_rows(
        similar_pairs(documents(spark, rows), block_shingles=4000),
        edges + duplicate_pairs,
    )


def test_join_scales_linearly_for_near_duplicates_and_shared_boilerplate(
    spark, monkeypatch
):
    rng = Random(3)
    tile_row_counts = []
    original_per_tile = jaccard_join._per_tile
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 80)
    texts = [f"{base_text} copy{i}" for i in range(1000)]
    texts += [f"{generate_text(rng, 40)} {boilerplate}" for _ in range(1000)]

    def spy_per_tile(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_per_tile(tiles_df, *args)

    monkeypatch.setattr(jaccard_join, "_per_tile", spy_per_tile)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), block_shingles=2500
    )
    group_sizes = Counter(
        component for _, _, component in collect_sorted_rows(groups_df)
    )
    assert group_sizes == {0: 1000} | dict.fromkeys(range(1000, 2000), 1)
    assert sum(tile_row_counts) < 1.5 * len(texts)


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    text = generate_text(Random(4), 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (5, None),
        (6, None),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(deduplicated_df, docs_df.where("doc_id IN (3, 5, 6)").distinct())


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        PartEnum(1.5)


def generate_templated_pages(
    rng: Random, template: str, num_pages: int, own_words: int
) -> list[str]:
    return [
        " ".join([template, *(f"w{rng.random()}" for _ in range(own_words))])
        for _ in range(num_pages)
    ]


def test_shuffle_scales_linearly_for_templated_pages_just_below_threshold(spark):
    def count_shuffled_rows_per_page(num_pages: int) -> float:
        rng = Random(7)
        # Each pair of pages shares 80 of 102 shingles, and every tenth page has a near duplicate.
        texts = generate_templated_pages(
            rng, generate_text(rng, 84), num_pages, own_words=11
        )
        rows = [
            *enumerate(texts),
            *((num_pages + n, f"{texts[n]} more") for n in range(0, num_pages, 10)),
        ]

        def run_dedup():
            groups_df = near_duplicate_groups(
                documents(spark, rows), block_shingles=512
            )
            assert_same_rows(
                groups_df.drop("n_shingles"), [(n, n % num_pages) for n, _ in rows]
            )

        return count_shuffled_rows(spark, run_dedup) / num_pages

    assert count_shuffled_rows_per_page(600) < 1.2 * count_shuffled_rows_per_page(150)


def test_templated_pages_match_at_threshold(large):
    rng, texts = Random(8), []
    # Two pages sharing 80 shingles match if they have at most 20 unique shingles between them.
    for page_counts in (
        {11: 20, 10: 2},
        {12: 15, 11: 10, 9: 1},
        {21: 10, 20: 10, 0: 1},
    ):
        template = generate_text(rng, 84)
        for num_unique_words, num_pages in page_counts.items():
            texts += generate_templated_pages(
                rng, template, num_pages, num_unique_words
            )
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        *((n, generate_text(rng, 200)) for n in range(0, len(texts), 9)),
    ]
    sets = [(n, shingle_set(text, 5)) for n, text in rows]
    edges = [
        (m, n) for m, a in sets for n, b in sets if 5 * len(a & b) >= 4 * len(a | b)
    ]
    expected = reference_components(range(len(texts)), edges)
    assert len(set(expected.values())) == len(texts) - 21
    groups_df = near_duplicate_groups(documents(large, rows), block_shingles=256)
    assert_same_rows(groups_df.drop("n_shingles"), expected.items())


def test_buckets_spanning_few_blocks_skip_unique_shingle_count(spark, monkeypatch):
    rng = Random(9)
    row_counts = []
    original_own_shingles = jaccard_join._Join._own_shingles
    # Each cluster spans about four blocks and is connected only through its last page.
    texts = []
    for _ in range(5):
        template = generate_text(rng, 84)
        texts += generate_templated_pages(
            rng, template, 15, 11
        ) + generate_templated_pages(rng, template, 1, 9)
    texts += generate_templated_pages(rng, generate_text(rng, 84), 16, 11)

    def spy_own_shingles(join, sets_df):
        row_counts.append(sets_df.count())
        return original_own_shingles(join, sets_df)

    monkeypatch.setattr(jaccard_join._Join, "_own_shingles", spy_own_shingles)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), block_shingles=512
    )
    expected = [(n, n - n % 16 if n < 80 else n) for n in range(len(texts))]
    assert_same_rows(groups_df.drop("n_shingles"), expected)
    assert not row_counts


def test_unique_shingle_filter_only_prunes_pairs_with_known_counts(spark):
    member_type = "struct<doc_id: long, component: long, own: long, room: long>"
    rows = [
        (1, 0, [(1, 1, 50, -5), (2, 2, 3, 10)]),
        (1, 1, [(3, 3, 4, 10), (4, 4, 11, 2)]),
        (2, 0, [(1, 1, 50, -5)]),
        (2, 2, [(5, 5, None, None), (6, 6, 50, -5)]),
        (3, 3, [(7, 7, None, None)]),
        (3, 4, [(8, 7, None, None)]),
    ]
    buckets_df = spark.createDataFrame(
        rows, f"bucket long, block long, members array<{member_type}>"
    )
    candidates_df = jaccard_join._find_candidate_blocks(buckets_df, materialize)
    assert_same_rows(candidates_df, [(2, 0, 1), (3, 1, 0), (1, 0, 2), (5, 2, 0)])
