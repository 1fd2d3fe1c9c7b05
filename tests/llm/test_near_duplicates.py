"""Tests that the Jaccard join matches a brute-force pairwise comparison for any block size."""

import itertools
import random

import pytest

from barwright.llm import near_duplicates
from barwright.llm.minhash import MAX_HASHES, choose_banding
from barwright.llm.near_duplicates import (
    JaccardJoin,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    ODD_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    replace_words,
    generate_prose,
)

SMALL_BLOCKS = JaccardJoin(block_texts=8, block_shingles=5_000)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(texts):
    """Return each text's cluster ID and link count by comparing all pairs."""
    shingle_sets = [shingles(text) for text in texts]
    cluster_ids, link_counts = list(range(len(texts))), [0] * len(texts)
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [low if label == high else label for label in cluster_ids]
    return dict(enumerate(zip(cluster_ids, link_counts)))


def generate_texts():
    rng = random.Random(0)
    frequent_text = generate_prose(1, 150)
    long_text = generate_prose(2, 20_000)
    boundary_text = generate_prose(4, 44)
    texts = [
        *ODD_TEXTS,
        *["One", "two words", "two  WORDS\n", "words two"],
        *[frequent_text] * 20,
        *[
            replace_words(frequent_text, rng.sample(range(150), 1 + n % 4), n)
            for n in range(60)
        ],
        # A chain: each text is similar to its neighbours only.
        *[
            replace_words(generate_prose(3, 100), range(0, 14 * step, 7))
            for step in range(8)
        ],
        # Exactly at the Jaccard threshold, and just below it.
        *[
            boundary_text,
            f"{boundary_text} {generate_prose(5, 10)}",
            f"{generate_prose(6, 11)} {boundary_text}",
        ],
        *[
            long_text,
            replace_words(long_text, range(0, 20_000, 100)),
            f"{long_text} {generate_prose(7, 6_000)}",
        ],
        *[
            f"{generate_prose(8, 40)} {generate_prose(100 + n, 4 + n)}"
            for n in range(25)
        ],
        *[generate_prose(200 + n) for n in range(30)],
    ]
    rng.shuffle(texts)
    return texts


TEXTS = generate_texts()
ROWS = [
    *enumerate(TEXTS),
    *list(enumerate(TEXTS))[:20],
    (None, TEXTS[0]),
    (None, TEXTS[0]),
]


@pytest.fixture(scope="module")
def expected():
    return brute_force_clusters(TEXTS)


@pytest.mark.parametrize("join", [JaccardJoin(), SMALL_BLOCKS], ids=["whole", "tiled"])
def test_clusters_and_link_counts_match_brute_force(spark, expected, join):
    rows = cluster_near_duplicates(make_documents_df(spark, ROWS), join).collect()
    assert len(rows) == len(TEXTS)
    assert {row.doc_id: (row.class_id, row.n_links) for row in rows} == expected


def test_keeps_smallest_id_per_cluster_and_preserves_columns(spark, expected):
    rows = drop_near_duplicates(make_documents_df(spark, ROWS), SMALL_BLOCKS).collect()
    rows_with_id = [row for row in rows if row.doc_id is not None]
    assert sorted(row.doc_id for row in rows_with_id) == sorted(
        {label for label, _ in expected.values()}
    )
    assert (
        all(row.text == TEXTS[row.doc_id] for row in rows_with_id)
        and len(rows) == len(rows_with_id) + 2
    )
    assert_extra_columns_preserved(rows[0])


@pytest.fixture
def texts_sent(monkeypatch):
    """Record the number of texts that each join step sends to its tiles."""
    sent_counts = []
    original_tiles = near_duplicates._tiles

    def tiles_spy(docs_df, members_df, assignments_df, *extra_columns):
        sent_counts.append(
            sum(
                len(row.partners) for row in assignments_df.select("partners").collect()
            )
        )
        return original_tiles(docs_df, members_df, assignments_df, *extra_columns)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    return sent_counts


def test_deduplicates_large_cluster_without_cross_block_tiles(spark, texts_sent):
    duplicate_rows = [
        (n, replace_words(generate_prose(0, 400), [n], n)) for n in range(200)
    ]
    deduplicated_rows = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows), SMALL_BLOCKS
    ).collect()
    assert [row.doc_id for row in deduplicated_rows] == [0]
    assert sum(texts_sent) < 2 * len(duplicate_rows)


def test_link_counting_is_linear_for_large_group_with_leading_outlier(
    spark, texts_sent
):
    original = generate_prose(0, 400)
    texts = [
        replace_words(original, range(5, 400, 36)),
        *[replace_words(original, [n], n) for n in range(200)],
    ]
    texts += texts[1:4]
    rows = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), SMALL_BLOCKS
    ).collect()
    assert {
        row.doc_id: (row.class_id, row.n_links) for row in rows
    } == brute_force_clusters(texts)
    assert sum(texts_sent) < 3 * len(texts)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95, 1.0])
def test_banding_meets_target_recall_within_hash_budget(threshold):
    banding = choose_banding(threshold, 0.9999)
    assert (
        banding.recall(threshold) >= 0.9999
        and banding.bands * banding.rows <= MAX_HASHES
    )
    assert banding.recall(threshold / 10) < 0.1


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).collect() == []
