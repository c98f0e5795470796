"""Tests that review keywords are counted and ranked in partitions of bounded size."""

from random import Random

from rentlens.analytics import reviews
from rentlens.operators.top import top_per_group
from rentlens.queries.reviews import review_keywords
from tests.support import assert_matches_sql, largest_partition_share, write_tables


def test_partitioning_scales_with_text_size_and_splits_skewed_property(
    spark, tmp_path, monkeypatch
):
    rng, partition_shares = Random(1), []
    # Synthetic reviews of random words. Property 1 is a hot key with a third of them; 200 has no listing.
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    property_ids = [*range(201), *range(201), *[1] * 200, None]
    texts = [
        (property_id, " ".join(rng.choices(vocabulary, k=20)))
        for property_id in property_ids
    ]
    texts += [(201, None), (202, ""), (203, "42!"), texts[5]]
    tables = {
        "review": [(n, *text, 3, None, None, None) for n, text in enumerate(texts)],
        "rental_property": [
            (n, None, None, None, None) for n in range(205) if n != 200
        ],
    }

    def spy_top_per_group(df, *args):
        partition_shares.append(largest_partition_share(df))
        return top_per_group(df, *args)

    monkeypatch.setattr(reviews, "TEXT_BYTES_PER_TASK", 2000, raising=False)
    monkeypatch.setattr(reviews, "top_per_group", spy_top_per_group)
    folder = write_tables(tmp_path, tables)
    assert_matches_sql(review_keywords(spark, folder), folder, "review_keywords")
    assert max(partition_shares) < 0.1
