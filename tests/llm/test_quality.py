import random
from collections import Counter

import numpy as np
import pytest

from comptoir.llm import mcd
from comptoir.llm.quality import evaluate_quality
from comptoir.llm.tables import read_table
from comptoir.sources.tables import from_rows
from tests.compare import rows_of
from tests.llm.corpora import (
    sort_rows,
    edge_case_documents,
    generate_words,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string"
BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            n + k
            for n, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_brute_force_and_small_corpus_uses_only_base_rules(spark):
    half_repeated = " ".join(
        [f"a{n}" for n in range(15)] * 2 + [f"b{n}" for n in range(30)]
    )
    texts = [
        "a a a a",
        "x\n\nx\n \n \nx \nx",
        "<#é|🙂>",
        "a b c a b",
        half_repeated,
        half_repeated[:-4],
    ]
    rows = [*enumerate(texts), *edge_case_documents(50)]
    docs_df = with_clashing_columns(
        from_rows(spark, [(*row, None, None) for row in rows], SCHEMA)
    )
    expected = ((n, *base_counts(text)) for n, text in rows)
    actual = rows_of(evaluate_quality(docs_df), *BASE_COLUMNS, "kept", "distance")
    assert actual == sort_rows((*row, not row[-1], None) for row in expected)


def test_detects_outliers_per_language_and_source(spark):
    rng = random.Random(11)

    def make_rows(count, lang, source, transform):
        return [
            (transform(" ".join(generate_words(rng, 200))), lang, source)
            for _ in range(count)
        ]

    inliers = make_rows(150, "en", "news", str) + make_rows(
        60, "en", "cables", str.upper
    )
    inliers += (
        make_rows(60, None, None, str)
        + make_rows(2, "en", "tiny", str)
        + make_rows(2, "xx", "tiny", str)
    )
    outliers = make_rows(40, "en", "news", str.upper) + make_rows(
        5, "en", "cables", str
    )
    outliers += make_rows(2, None, None, str.upper) + make_rows(
        3, "xx", "tiny", str.upper
    )
    docs_df = from_rows(
        spark, [(n, *row) for n, row in enumerate(inliers + outliers)], SCHEMA
    )
    kept_flags = [
        row[1] for row in rows_of(evaluate_quality(docs_df), "doc_id", "kept")
    ]
    assert kept_flags == [True] * len(inliers) + [False] * len(outliers)


def test_unsupervised_filter_agrees_with_ground_truth_labels(spark, sample_dir):
    scored_df = evaluate_quality(read_table(spark, sample_dir, "documents")).where(
        "NOT base_failed"
    )
    counts = Counter(
        rows_of(
            scored_df.join(read_table(spark, sample_dir, "labels"), "doc_id"),
            "quality",
            "kept",
        )
    )
    assert counts[1, False] <= 0.01 * counts[1, True]
    assert counts[0, True] <= 0.1 * counts[0, False]


def test_mcd_matches_reference_c_steps_despite_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[100.0, 80.0], [80.0, 100.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 3000)
    points = np.vstack([inliers, rng.normal([60, -60], 8, (1200, 2))])
    points_df = from_rows(
        spark, [(7, p) for p in points.tolist()], "group long, point array<double>"
    )
    model = mcd.fit(points_df, 2, support=0.6, min_points=10).first()

    center = np.median(points, axis=0)
    scatter = np.eye(2)
    for _ in range(50):
        distances = np.einsum(
            "ij,jk,ik->i", points - center, np.linalg.inv(scatter), points - center
        )
        nearest = points[np.argsort(distances)[: int(0.6 * len(points))]]
        center = nearest.mean(axis=0)
        scatter = np.cov(nearest.T) + np.eye(2)
    whitener = np.reshape(model.whitener, (2, 2))
    estimated_scatter = np.linalg.inv(whitener.T @ whitener)
    assert model.center == pytest.approx(center, abs=0.5)
    assert estimated_scatter / estimated_scatter[0, 0] == pytest.approx(
        scatter / scatter[0, 0], abs=0.05
    )


def test_chi_square_quantiles_match_reference_values():
    assert mcd.chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)
    assert mcd.chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)
