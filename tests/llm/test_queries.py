"""The ready-made corpus queries and the pipeline, on the samples and on odd and empty tables."""

import zlib
from collections import Counter
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rentlens.llm import queries
from rentlens.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from tests.llm.support import EDGE_CASE_TEXTS, generate_text
from tests.support import make_arrow_table, collect_sorted_rows, sample_folder

TABLES = {
    "documents": "doc_id long, text string, source string, score string, size string, row string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}
QUERIES = [
    corpus_pipeline.run,
    queries.personal_data,
    queries.benchmark_contamination,
    queries.repeated_lines,
    queries.token_stream,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.near_duplicates,
    queries.duplicate_embeddings,
    queries.source_mix,
]


def write_corpus(folder, **tables) -> str:
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def sample(table: str, column: str) -> dict:
    rows = pq.read_table(f"{sample_folder('sf0.1')}/{table}.parquet").to_pydict()
    return dict(zip(rows["doc_id"], rows[column], strict=True))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_give_empty_results(spark, tmp_path, concurrently, query):
    folder = write_corpus(tmp_path)

    def check(query):
        assert collect_sorted_rows(query(spark, folder)) == []

    concurrently(check)


@pytest.mark.parametrize(
    "query, column, folds, fold, threshold, least_f1",
    [
        (queries.quality_scores, "quality", 3, 1, 0.5, 0.98),
        (queries.toxicity_scores, "toxic", 4, 2, 0.3, 0.92),
    ],
)
def test_classifiers_are_right_on_held_out_samples(
    spark, query, column, folds, fold, threshold, least_f1
):
    labels = sample("labels", column)
    outcomes = Counter()
    for doc_id, held_out, score, predicted in collect_sorted_rows(
        query(spark, sample_folder("sf0.1"))
    ):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert predicted == (score >= threshold)
        if held_out and doc_id in labels:
            outcomes[labels[doc_id], predicted] += 1
    right_on_rare_class = 2 * min(outcomes[0, 0], outcomes[1, 1])
    assert (
        right_on_rare_class / (right_on_rare_class + outcomes[0, 1] + outcomes[1, 0])
        > least_f1
    )


def test_personal_data_keeps_all_pattern_matches_and_adds_little(spark):
    texts = sample("documents", "text")
    added = Counter()
    result = collect_sorted_rows(queries.personal_data(spark, sample_folder("sf0.1")))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, spans in result:
        matches = sorted(find_pattern_spans(texts[doc_id]), key=lambda span: span.start)
        listed = [":".join(map(str, span)) for span in matches]
        assert counts == [
            sum(span.kind == kind for span in matches) for kind in PATTERN_KINDS
        ]
        assert digest == sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(spans.split(","))
        added.update(
            span.split(":")[0] for span in set(spans.split(",")) - {"", *listed}
        )
    assert 0 < added.total() < 0.05 * len(texts)


def test_every_stage_of_the_pipeline_acts_on_what_the_last_one_kept(spark, tmp_path):
    random = Random(1)
    question, texts = generate_text(random, 30), [
        generate_text(random, random.randint(80, 200)) for _ in range(60)
    ]
    # Deliberately corrupted for the test.
    texts += ["$$$ WIN!!! " * random.randint(30, 90) for _ in range(20)]
    texts += [
        texts[3],
        f"{texts[4]} {generate_text(random, 2)}",
        f"{generate_text(random, 99)} {question}",
    ]
    texts += EDGE_CASE_TEXTS
    docs = [
        (n, text, ["a", "b", None][n % 3], "own", None, "own")
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n < 60), None) for n in range(80) if n % 5]
    odd_rows = [docs[7], (None, *docs[8][1:])]
    folder = write_corpus(
        tmp_path, documents=docs + odd_rows, labels=labels, benchmark=[(1, question)]
    )

    result = (
        corpus_pipeline.run(spark, folder, str(tmp_path / "out"))
        .orderBy("start")
        .collect()
    )
    kept = []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stored = collect_sorted_rows(spark.read.parquet(str(tmp_path / "out" / name)))
        assert set(stored) <= {*docs, *odd_rows}
        kept.append(Counter(row[0] for row in stored))
    good, originals, clean, mixed = kept
    assert {n for n in good if n in range(83)} == {*range(60), 80, 81, 82}
    assert good - originals == {7: 1, None: 1, 80: 1, 81: 1}
    assert originals - clean == {82: 1}
    assert set(mixed) < set(clean)
    assert max(mixed.values()) > 1
    assert [row.doc_id for row in result] == sorted(mixed.elements())
    assert result[-1].start == sum(row.n_tokens for row in result[:-1])
