"""Tests that the MinHash search finds the same items as a brute-force all-pairs comparison."""

from random import Random

import pyarrow as pa

from rentlens.llm.decontamination import (
    ItemIndex,
    compute_contamination,
    drop_contaminated,
    find_items,
)
from rentlens.llm.words import bare_words, shingles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    shingle_set,
    with_conflicting_columns,
)
from tests.support import make_arrow_table, assert_same_rows, make_df

ITEMS_SCHEMA = "item_id long, text string"


def reference_containment(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_shingles = [
        (item_id, shingle_set(text, 5, bare=True)) for item_id, text in items
    ]
    doc_shingles = [(doc_id, shingle_set(text, 5, bare=True)) for doc_id, text in docs]
    scores = (
        (d, i, len(item & doc) / len(item))
        for d, doc in doc_shingles
        for i, item in item_shingles
        if item
    )
    return [row for row in scores if row[2] >= 0.8]


def contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = Random(1)
    items = [
        generate_text(rng, num_words)
        for num_words in (3, 5, 6, 9, 13, 21, 37, 70, 140, 600) * 3
    ]
    texts = [*EDGE_CASE_TEXTS, *(generate_text(rng, 200) for _ in range(20))]
    for item in items:
        words = item.split()
        first_half = " ".join(words[: len(words) // 2])
        second_half = " ".join(words[len(words) // 2 :])
        texts += [
            item,
            f"{generate_text(rng, 2500)} “{item.upper().replace(' ', ',  ')}”{generate_text(rng, 500)}",
            f"{generate_text(rng, 90)} {apply_random_edits(rng, item, len(words) // 25 + 1)}",
            f"{second_half} {generate_text(rng, 700)} {first_half}",
        ]
    return list(enumerate(texts)), list(enumerate([*items, *EDGE_CASE_TEXTS, items[5]]))


def test_finds_exact_edited_and_split_items_across_index_blocks(large):
    docs, items = contaminated_corpus()
    items_df = with_conflicting_columns(
        make_df(large, ITEMS_SCHEMA, [*items, items[4], (None, items[4][1])])
    )
    docs_df = documents(large, [*docs, docs[-1], (None, docs[-1][1])])
    assert_same_rows(
        find_items(docs_df, items_df, index_bytes=16_000),
        reference_containment(docs, items),
    )


def test_unrelated_documents_produce_no_candidates():
    rng = Random(2)
    items = make_arrow_table(
        ITEMS_SCHEMA,
        enumerate(generate_text(rng, num_words) for num_words in range(10, 200)),
    )
    doc_shingles = shingles(
        bare_words(pa.array([generate_text(rng, 500) for _ in range(50)])).hashes(), 5
    )
    index = ItemIndex.build(items, width=5, threshold=0.8, miss_rate=1e-6)
    assert sum(len(candidates) for _, candidates in index.candidates(doc_shingles)) == 0


def test_index_of_items_without_tokens_returns_no_matches():
    index = ItemIndex.build(make_arrow_table(ITEMS_SCHEMA, [(1, "?!")]), 5, 0.8, 1e-6)
    assert not len(
        index.search(pa.record_batch({"doc_id": [1], "text": ["?! a"]}))["item_id"]
    )


def test_reports_best_match_and_drops_contaminated_rows(spark):
    question = "what is the capital of the small island in the northern sea"
    items = make_df(
        spark, ITEMS_SCHEMA, [(9, question), (4, question), (2, f"{question} today")]
    )
    docs = documents(
        spark, [(1, f"Quiz: {question}?"), (2, None), (3, "a"), (3, "a"), (None, "b")]
    )
    clean_rows = [(doc_id, False, 0, None, None) for doc_id in (2, 3)]
    assert_same_rows(
        compute_contamination(docs, items), [(1, True, 3, 4, 1.0), *clean_rows]
    )
    assert_same_rows(drop_contaminated(docs, items), docs.where("doc_id > 1"))
