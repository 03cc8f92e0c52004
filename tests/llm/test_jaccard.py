"""Tests for the chosen-path similarity join against a brute-force all-pairs reference."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    prose,
    split_words,
    with_extra_columns,
)
from tillstream.llm import jaccard, plans
from tillstream.llm.chosen_path import SearchConfig
from tillstream.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    similarity_clusters,
)
from tillstream.llm.shingles import (
    count_intersections,
    build_shingle_sets,
    compute_minhash_signatures,
)
from tillstream.scaling.joins import BROADCAST_BYTES_SETTING
from tillstream.scaling.sieve import PAGE_BYTES
from tillstream.session import session_settings


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force_clusters(rows):
    """Return a Counter of each row's (doc id, cluster id, link count, cluster size)."""
    shingle_sets = [shingles(row[1]) for row in rows]
    inverted_index = defaultdict(list)
    clusters = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for i, shingle_set in enumerate(shingle_sets):
        for j, overlap in Counter(
            k for shingle in shingle_set for k in inverted_index[shingle]
        ).items():
            if 5 * overlap >= 4 * (len(shingle_set) + len(shingle_sets[j]) - overlap):
                link_counts.update((i, j))
                merged = clusters[i] | clusters[j]
                for member in merged:
                    clusters[member] = merged
        for shingle in shingle_set:
            inverted_index[shingle].append(i)
    cluster_ids = [
        min({rows[m][0] for m in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (row[0], cluster_ids[i], link_counts[i], len(clusters[i]))
        for i, row in enumerate(rows)
    )


def found(df):
    return Counter(map(tuple, df.collect()))


def test_hashed_shingle_intersections_match_reference():
    rng = random.Random(3)
    vocabulary = [
        "a",
        "b",
        "é",
        "\x00",
        "\x00\x00",
        "eight888",
        "eight8888",
        "x" * 16,
        "x" * 17,
    ]
    texts = [
        " \t".join(rng.choices(vocabulary, k=rng.randrange(300))) for _ in range(200)
    ]
    texts += [
        "",
        " ",
        *vocabulary,
        *[replace_words(prose(0, 50), seed, 2) for seed in range(100)],
    ]
    rng.shuffle(texts)
    reference_sets = list(map(shingles, texts))
    hashed_sets = build_shingle_sets(pa.array(texts), 5)
    expected = np.array(
        [[len(left & right) for right in reference_sets] for left in reference_sets]
    )
    tokens = np.concatenate(hashed_sets)
    sizes = np.array(list(map(len, hashed_sets)))
    assert (count_intersections(tokens, sizes, len(texts)) == expected).all()
    assert (count_intersections(tokens, sizes, 120) == expected[:120, 120:]).all()


def test_minhash_agreement_is_consistent_with_independent_trials():
    token_pools = np.random.default_rng(0).integers(1 << 63, size=(2_000, 100))
    left_signatures = compute_minhash_signatures(list(token_pools[:, :90]), 0)
    right_signatures = compute_minhash_signatures(list(token_pools[:, 10:]), 0)
    agreement = (left_signatures == right_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.005)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / 128) ** 0.5, rel=0.1)


def test_run_count_increases_with_recall_and_depth():
    assert (
        SearchConfig(recall=0.9).runs_for(3)
        < SearchConfig().runs_for(3)
        < SearchConfig().runs_for(12)
    )
    assert SearchConfig(threshold=1).runs_for(9) == 1
    with pytest.raises(ValueError):
        SearchConfig(recall=1)


def test_links_pairs_at_threshold_but_not_below(spark):
    # In each pair, one text has 50 shingles and the other has a subset of 40 or 39.
    lengths = [
        (pair, length) for pair in range(1_200) for length in (54, 44 - pair % 2)
    ]
    texts = [
        " ".join(f"w{pair}_{i}" for i in range(length)) for pair, length in lengths
    ]
    rows = similarity_clusters(documents(spark, enumerate(texts))).collect()
    linked_counts = Counter(row.doc_id // 2 % 2 for row in rows if row.n_links)
    assert linked_counts[0] >= 0.995 * 1_200 and linked_counts[1] == 0


def test_handles_dense_clusters_chains_and_shared_passages_with_small_buckets_and_tiles(
    spark,
):
    original = prose(1, 200)
    passage = prose(2, 70)
    chain_words = prose(3, 700).split()
    texts = [original] * 200 + [
        replace_words(original, seed, 1 + seed % 6) for seed in range(150)
    ]
    texts += [f"{passage} {prose(seed, 60)}" for seed in range(10, 130)]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 590, 10)]
    rows = list(enumerate(texts))
    join = JaccardJoin(SearchConfig(bucket_limit=20), block_texts=25)
    docs = documents(spark, rows)
    expected = brute_force_clusters(rows)
    assert found(similarity_clusters(docs, join)) == expected
    retained_ids = sorted(
        row.doc_id for row in drop_near_duplicates(docs, join).collect()
    )
    assert retained_ids == sorted({cluster_id for _, cluster_id, _, _ in expected})


def test_avoids_all_pairs_comparison_for_long_chains_and_dense_clusters(
    spark, monkeypatch
):
    compared_rows = spark.sparkContext.accumulator(0)
    original_compare_tile = jaccard._compare_tile

    def compare_tile_spy(tile, threshold):
        compared_rows.add(len(tile))
        return original_compare_tile(tile, threshold)

    monkeypatch.setattr(jaccard, "_compare_tile", compare_tile_spy)
    chain_words = prose(3, 6_100).split()
    original = prose(4, 400)
    texts = [
        " ".join(chain_words[start : start + 104]) for start in range(0, 6_000, 10)
    ]
    texts += [replace_words(original, seed, 1) for seed in range(600)]
    result = similarity_clusters(
        documents(spark, enumerate(texts)), JaccardJoin(block_texts=20)
    )
    assert found(result.select("class_id", "n_links")) == {
        (0, 1): 2,
        (0, 2): 598,
        (600, 599): 600,
    }
    # Each cluster has 30 blocks. A chain text overlaps 18 others; the dense cluster needs no tiles.
    assert 600 < compared_rows.value <= 19 * 600


def test_edge_case_clusters_match_brute_force_without_broadcast(
    odd_docs, without_broadcast
):
    docs = with_extra_columns(odd_docs, "digest", "node", "class_id")
    assert found(similarity_clusters(docs)) == brute_force_clusters(EDGE_CASE_ROWS)


@pytest.mark.parametrize("limit", [1 << 20, PAGE_BYTES], ids=["broadcast", "sifted"])
def test_deduplication_keeps_one_row_per_cluster(spark, limit):
    text = prose(20, 300)
    rows = [
        *EDGE_CASE_ROWS,
        (30, text),
        (21, replace_words(text, 1, 1)),
        (21, text.upper()),
        (None, text),
    ]
    docs = with_extra_columns(documents(spark, rows), "_digest", "verdict", "count")
    with session_settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 4, 4, None, 7, 8, -9, 21]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_corpus_clusters_match_brute_force(spark, corpus_dir, corpus):
    expected = brute_force_clusters([(doc["doc_id"], doc["text"]) for doc in corpus])
    assert found(plans.near_duplicate_classes(spark, corpus_dir)) == expected
