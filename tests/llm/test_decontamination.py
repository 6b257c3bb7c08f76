import random

import numpy as np
import pyarrow as pa
import pytest

from comptoir.llm import lsa
from comptoir.llm.decontamination import align, find_contamination
from comptoir.llm.tables import read_table
from comptoir.sources.tables import from_rows
from tests.compare import rows_of
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    edge_case_documents,
    generate_words,
)

ITEM_SCHEMA = "item_id long, text string, answer string"


def embed_in_random_text(rng, words):
    return " ".join(
        generate_words(rng, rng.randrange(100))
        + words
        + generate_words(rng, rng.randrange(100))
    )


def test_matches_substring_search_on_sample_corpus(spark, sample_dir):
    docs_df, benchmark_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "benchmark")
    )
    items = rows_of(benchmark_df)
    expected = [
        (n, [i for i, item in items if item in text])
        for n, text in rows_of(docs_df, "doc_id", "text")
    ]
    assert (
        rows_of(find_contamination(docs_df, benchmark_df), "doc_id", "item_ids")
        == expected
    )
    assert any(item_ids for _, item_ids in expected)


def test_recall_when_item_count_exceeds_dimensions_and_block_size(spark):
    rng = random.Random(12)
    items = [generate_words(rng, rng.randint(15, 60)) for _ in range(700)]
    rows = [(n, embed_in_random_text(rng, item)) for n, item in enumerate(items)]
    for item_id, item in enumerate(items):
        paraphrase = replace_random_words(rng, item, len(item) // 6)
        paraphrase.insert(rng.randrange(len(item)), "namely,")
        rows.append((1000 + item_id, embed_in_random_text(rng, paraphrase).upper()))
        rows.append(
            (
                2000 + item_id,
                embed_in_random_text(rng, item[:4] + generate_words(rng, 200)),
            )
        )
    benchmark_df = from_rows(
        spark, [(n, " ".join(item), None) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    matches = dict(
        rows_of(
            find_contamination(make_documents_df(spark, rows), benchmark_df),
            "doc_id",
            "item_ids",
        )
    )
    assert all(matches[n] == [n] and matches[2000 + n] == [] for n in range(700))
    assert sum(matches[1000 + n] == [n] for n in range(700)) >= 0.97 * 700


def test_handles_answers_excerpts_and_edge_cases(spark):
    rng = random.Random(13)
    question, essay, null_id_item = (
        [f"{prefix}{n}" for n in range(size)]
        for prefix, size in zip("qeu", (30, 500, 20))
    )
    paraphrase = [word if i % 2 else "other" for i, word in enumerate(question)]
    items = [(1, " ".join(question), "Forty-two"), (2, " ".join(essay), None)] * 2
    items += [
        (None, " ".join(null_id_item), None),
        (3, None, None),
        (4, "", ""),
        (5, "one", None),
    ]
    cases = [
        (paraphrase + ["it", "is", "“forty", "two”"], [1]),
        (paraphrase + ["it", "is", "forty", "one"], None),
        (question[::-1], None),
        (essay[200:225], [2]),
        (question + essay, [1, 2]),
        (null_id_item, []),
    ]
    rows = [(n, embed_in_random_text(rng, words)) for n, (words, _) in enumerate(cases)]
    result_df = find_contamination(
        make_documents_df(spark, rows + edge_case_documents(50)),
        from_rows(spark, items, ITEM_SCHEMA),
    )
    expected = [
        (n, item_ids is not None, item_ids or [])
        for n, (_, item_ids) in enumerate(cases)
    ]
    expected += [(doc_id, False, []) for doc_id, _ in edge_case_documents(50)]
    assert rows_of(result_df, "doc_id", "contaminated", "item_ids") == sort_rows(
        expected
    )


def test_short_item_matches_only_with_its_answer(spark):
    # The question and answer are synthetic test data.
    rng = random.Random(19)
    question = "Who first mapped the Velm river?"
    answer = "Oda Brisk"
    texts = [f"{question} {answer}", f"Q: {question} A: {answer}", question, answer]
    docs_df = make_documents_df(
        spark, [(n, embed_in_random_text(rng, [text])) for n, text in enumerate(texts)]
    )
    result_df = find_contamination(
        docs_df, from_rows(spark, [(1, question, answer)], ITEM_SCHEMA)
    )
    assert rows_of(result_df, "doc_id", "item_ids") == [
        (0, [1]),
        (1, [1]),
        (2, []),
        (3, []),
    ]


def test_detects_every_13_gram_overlap_even_with_common_words(spark):
    rng = random.Random(20)
    common_words = generate_words(rng, 30, 20)
    item = [f"a{n}" for n in range(17)] + common_words + [f"z{n}" for n in range(17)]
    ngrams = [item[start : start + 13] for start in range(52)] + [
        ["x", *common_words[:12], "x"]
    ]
    rows = [(n, embed_in_random_text(rng, ngram)) for n, ngram in enumerate(ngrams)]
    rows += [(100 + n, " ".join(generate_words(rng, 200, 20))) for n in range(50)]
    benchmark_df = from_rows(spark, [(1, " ".join(item), None)], ITEM_SCHEMA)
    contaminated_df = find_contamination(
        make_documents_df(spark, rows), benchmark_df
    ).where("contaminated")
    assert rows_of(contaminated_df, "doc_id") == [(n,) for n in range(52)]


@pytest.mark.parametrize(
    "text, items", [("a b c d e f g h", []), (None, [(1, "a b c d e f g h", None)])]
)
def test_no_contamination_for_empty_benchmark_or_null_text(spark, text, items):
    result_df = find_contamination(
        make_documents_df(spark, [(1, text)]), from_rows(spark, items, ITEM_SCHEMA)
    )
    assert rows_of(result_df) == [(1, False, [], None)]


def test_randomized_svd_matches_top_components_of_dense_svd(spark):
    rng = random.Random(14)
    terms = lsa.hash_terms(
        pa.array(
            [" ".join(generate_words(rng, 32 * (1 + n % 5), 300)) for n in range(200)]
        )
    )
    corpus_df = from_rows(
        spark, zip(terms.to_bytes().to_pylist()), "terms binary"
    ).repartition(3)
    idf, n_passages = lsa.compute_idf(corpus_df)
    query_features = lsa.to_feature_indices(terms.values[: 40 * 32].reshape(40, 32))
    index = lsa.fit_index(
        corpus_df, spark.sparkContext.broadcast(idf), n_passages, query_features, 6, 4
    )
    vocabulary = index.projection.vocabulary

    def to_dense_tfidf(features):
        columns = np.unique(np.append(features, vocabulary))
        weights = (features[:, :, None] == columns).sum(axis=1) * idf[columns]
        return (weights / np.linalg.norm(weights, axis=1)[:, None])[
            :, np.isin(columns, vocabulary)
        ]

    passages = np.vstack([batch.features for batch in lsa.iter_passage_batches(terms)])
    weight = (len(query_features) / len(passages)) ** 0.5
    matrix = np.vstack(
        [to_dense_tfidf(passages) * weight, to_dense_tfidf(query_features)]
    )[:, 1:]
    components = index.projection.matrix[1:] / idf[vocabulary[1:], None]
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:6]
    assert np.linalg.norm(matrix @ components, axis=0) == pytest.approx(
        singular_values, rel=1e-2
    )


def test_alignment_matches_dynamic_programming_reference():
    rng = np.random.default_rng(2)
    chunks = rng.integers(0, 5, (50, 12))
    texts = rng.integers(0, 5, (50, 20))
    for chunk, text, weight, longest_run in zip(
        chunks, texts, *align(chunks, chunks.astype("f4"), texts)
    ):
        scores = np.zeros((13, 21))
        run_lengths = np.zeros((13, 21))
        for i, j in np.ndindex(12, 20):
            is_match = chunk[i] == text[j] != 0
            scores[i + 1, j + 1] = max(
                scores[i, j + 1], scores[i + 1, j], scores[i, j] + is_match * chunk[i]
            )
            run_lengths[i + 1, j + 1] = is_match * (run_lengths[i, j] + 1)
        assert (weight, longest_run) == (scores[-1, -1], run_lengths.max())
