import random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from comptoir.llm.count_min import CountMin
from comptoir.llm.substrings import remove_repeated_passages, find_candidate_passages
from comptoir.llm.tasks import select_id_and_text
from tests.compare import rows_of
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    sort_rows,
    deduplicate_by_id,
    edge_case_documents,
    generate_words,
    split_words,
)


def brute_force(rows, window):
    seen, removed_by_doc = set(), {None: set()}
    for doc_id, text in deduplicate_by_id(rows):
        words, removed_by_doc[doc_id] = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := " ".join(words[start : start + window])) in seen:
                removed_by_doc[doc_id].update(range(start, start + window))
            seen.add(ngram)
    for doc_id, text in rows:
        remaining_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_by_doc[doc_id]
        ]
        yield doc_id, len(split_words(text)), len(
            removed_by_doc[doc_id]
        ), remaining_words, sorted(removed_by_doc[doc_id])


@pytest.mark.parametrize("window", [20, 2])
def test_substring_dedup_matches_brute_force(spark, window):
    rng = random.Random(1)
    passage = generate_words(rng, 55)
    long_doc = generate_words(rng, 3000)
    texts = [
        generate_words(rng, rng.randrange(40)) + passage[: rng.randrange(56)]
        for _ in range(150)
    ]
    texts += [
        long_doc,
        replace_random_words(rng, long_doc, 60),
        long_doc,
        ["again"] * 2500,
        passage[:7] * 9,
    ]
    rows = [
        (n - 20, rng.choice([" ", "\n", " \t "]).join(words))
        for n, words in enumerate(texts)
    ]
    rows += edge_case_documents(1000)
    result = remove_repeated_passages(
        make_documents_df(spark, rows), window, block_bytes=50_000
    ).collect()
    actual = (
        (
            r.doc_id,
            r.n_words,
            r.n_removed,
            split_words(r.text),
            [n for span in r.removed for n in range(*span)],
        )
        for r in result
    )
    assert sort_rows(actual) == sort_rows(brute_force(rows, window))


def test_preserves_whitespace_outside_removed_passage(spark):
    docs_df = make_documents_df(spark, [(1, "a b c"), (2, " x\ty\na  b\nc\n\nz ")])
    assert rows_of(remove_repeated_passages(docs_df, 3), "doc_id", "text")[1] == (
        2,
        " x\ty\n\n\nz ",
    )


def test_keeps_first_occurrence_for_ids_at_int64_bounds(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    rows = [
        (min_id, "x a b"),
        (min_id + 1, "a\tb"),
        (max_id - 1, "y c d"),
        (max_id, "c d"),
    ]
    removed = rows_of(
        remove_repeated_passages(make_documents_df(spark, rows), 2),
        "doc_id",
        "n_removed",
    )
    assert removed == [(min_id, 0), (min_id + 1, 2), (max_id - 1, 0), (max_id, 2)]


def test_sketch_has_low_false_positive_rate_on_unique_windows(spark):
    rng = random.Random(2)
    docs_df = make_documents_df(
        spark, [(n, " ".join(generate_words(rng, 1019))) for n in range(100)]
    )
    candidates = find_candidate_passages(
        select_id_and_text(docs_df), 20, 50_000
    ).collect()
    assert sum(passage.windows for passage in candidates) < 500


def test_overloaded_sketch_has_no_false_negatives():
    sketch = CountMin(depth=3, shards=4, shard_cells=700)
    rng = np.random.default_rng(0)
    blocks = [rng.integers(0, 5000, 600).astype(np.uint64) for _ in range(4)]
    partials = pa.concat_tables(
        sketch.sketch(block_id, items) for block_id, items in enumerate(blocks)
    )
    merged = pa.concat_tables(
        sketch.merge(partials.filter(pc.field("shard") == s)) for s in range(12)
    )
    counts = np.bincount(np.concatenate(blocks).astype(int))
    for block_id, items in enumerate(blocks):
        candidates = sketch.repeated(
            items, merged.filter(pc.field("block") == block_id)
        )
        assert (
            set(np.flatnonzero(counts[items] > 1))
            <= set(candidates)
            < set(range(len(items)))
        )
