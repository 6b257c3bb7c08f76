import random
from itertools import combinations

import numpy as np
import pytest

from comptoir.llm import near_duplicates
from comptoir.llm.arrays import Ragged, mix64
from comptoir.llm.minhash import MinHash
from comptoir.llm.near_duplicates import cluster_near_duplicates
from tests.compare import NO_BROADCAST, rows_of, settings
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    deduplicate_by_id,
    edge_case_documents,
    generate_words,
    split_words,
)


def brute_force(rows):
    words = {
        doc_id: split_words(text)
        for doc_id, text in deduplicate_by_id(rows)
        if split_words(text)
    }
    shingles = {
        n: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for n, w in words.items()
    }
    degrees, clusters = dict.fromkeys(shingles, 0), {
        doc_id: {doc_id} for doc_id in shingles
    }
    for a, b in combinations(shingles, 2):
        if 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters |= dict.fromkeys(merged := clusters[a] | clusters[b], merged)
    return sort_rows((n, min(clusters.get(n, [n])), degrees.get(n, 0)) for n, _ in rows)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    original = generate_words(rng, 200)
    chain = [generate_words(rng, 200)]
    unique_words = [f"w{n}" for n in range(54)]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 3))
    texts = [
        replace_random_words(rng, original, rng.randrange(5)) for _ in range(150)
    ] + chain
    texts += [original[:100] + generate_words(rng, 60) for _ in range(40)]
    texts += [
        unique_words,
        unique_words[:44],
        unique_words[11:],
        ["a", "b"],
        ["a", "", "b"],
        ["a", "b", "c"],
    ]
    rng.shuffle(texts)
    return [
        (n - 9, " ".join(words)) for n, words in enumerate(texts)
    ] + edge_case_documents(1000)


def test_clusters_and_edge_counts_match_brute_force(spark, rows):
    assert rows_of(
        cluster_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force(rows)


def test_bucket_tiling_does_not_drop_or_duplicate_edges(spark, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 9)
    with settings(spark, NO_BROADCAST):
        assert rows_of(
            cluster_near_duplicates(make_documents_df(spark, rows))
        ) == brute_force(rows)


def test_lower_threshold_uses_smaller_bands_and_preserves_recall(spark):
    assert [MinHash(threshold).band_size for threshold in (0.3, 0.5, 0.8, 1)] == [
        1,
        2,
        5,
        200,
    ]
    with pytest.raises(ValueError, match="would miss"):
        MinHash(0.05)
    # Each pair of texts shares 20 of its 40 distinct n-grams (Jaccard similarity 0.5).
    starts = [n // 2 * 100 + n % 2 * 10 for n in range(200)]
    texts = [" ".join(f"w{n}" for n in range(start, start + 34)) for start in starts]
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, enumerate(texts)), minhash=MinHash(0.5)
    )
    assert rows_of(clusters_df) == [(n, n - n % 2, 1) for n in range(200)]


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    for matches in (5, 15, 22):
        density = similarity**matches * (1 - similarity) ** (25 - matches)
        tail = density[similarity >= 0.8].sum() / density.sum()
        assert MinHash().posteriors(25)[matches] == pytest.approx(tail, rel=1e-4)


@pytest.mark.parametrize("shift, survivors", [(10, 2000), (45, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, survivors):
    starts = np.arange(2000)[:, None] * 1000 + [0, shift]
    shingle_hashes = mix64((starts.reshape(-1, 1) + np.arange(90)).astype(np.uint64))
    signatures = MinHash().signatures(
        Ragged(shingle_hashes.ravel(), np.arange(4001) * 90)
    )
    assert (
        MinHash().promising(signatures, np.arange(4000).reshape(-1, 2).T).shape[1]
        == survivors
    )
