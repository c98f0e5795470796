"""Tests that source mixing meets its targets overall and at every step of the schedule."""

from collections import Counter
from random import Random

import pytest

from rentlens.llm.mixing import mix_sources, assign_cyclic_weights
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3.0 * sizes[s]
            for s, weight in uncapped.items()
            if weight * scale > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= over_cap


def test_skewed_corpus_mix_meets_capped_targets(large):
    rng = Random(1)
    sources = (
        ["Z"] * 8 + ["a"] * 300 + ["b"] * 90 + ["é"] * 100 + ["😀"] * 70 + [None] * 50
    )
    word_counts = [rng.randrange(30) for _ in sources]
    rows = [
        (n, "\tw " * word_counts[n] or None, source) for n, source in enumerate(sources)
    ]
    docs_df = with_conflicting_columns(
        make_df(large, DOCUMENTS_SCHEMA, [*rows, rows[9], (None, "no id", "a")])
    )
    sizes = Counter()
    for source, size in zip(sources, word_counts, strict=True):
        sizes[source] += size
    targets = reference_budget_allocation(
        sizes, dict(zip(sizes, (5, 2, 1) * 2, strict=True)), sum(word_counts)
    )
    assert targets["Z"] == 3 * sizes["Z"]

    mix = mix_sources(docs_df, assign_cyclic_weights(docs_df, (5, 2, 1)))
    usage = collect_sorted_rows(mix.usage())
    expected = [
        (n, word_counts[n], sizes[source], targets[source])
        for n, source in enumerate(sources)
    ]
    assert_same_rows([row[:4] for row in usage], expected)

    sampled_words = Counter()
    sample_counts = Counter()
    offset = 0
    for entry in mix.schedule.orderBy("finish", "doc_id").collect():
        assert entry.offset == offset
        offset += entry.size
        sampled_words[sources[entry.doc_id]] += entry.size
        sample_counts[entry.doc_id] += 1
        assert all(
            abs(sampled_words[s] - min(entry.finish, 1) * targets[s]) < 30
            for s in targets
        )
    assert sum(word_counts) - 30 < offset <= sum(word_counts)
    assert max(sample_counts.values()) == 3
    assert all(row[4] == row[1] * sample_counts[row[0]] for row in usage)
    assert any(sample_counts[n] for n in range(290, 308)), "the draw favours low ids"

    mixed_df = mix.take(docs_df)
    assert mixed_df.columns == docs_df.columns
    assert_same_rows(
        mixed_df.select("doc_id", "text", "source"),
        [rows[n] for n in sample_counts.elements()],
    )


def test_mix_with_ties_and_invalid_weights_is_independent_of_partitioning(spark):
    rows = [(n, "one two", "abcde"[n % 5]) for n in range(50)] + [
        (99, "w " * 100_000, "e")
    ]
    weights = [
        ("a", 0.25),
        ("b", 0.25),
        ("b", None),
        ("c", 0.0),
        ("d", float("nan")),
        ("x", 9.0),
    ]
    weights = make_df(spark, "source string, weight double", weights)
    first, second = (
        collect_sorted_rows(
            mix_sources(
                make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions),
                weights,
            ).schedule
        )
        for num_partitions in (1, 5)
    )
    assert first == second
    assert Counter(row[0] for row in first) == {n: 3 for n in range(50) if n % 5 < 2}


def test_rejects_invalid_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        mix_sources(None, None, max_epochs=0)
