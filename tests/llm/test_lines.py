import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from comptoir.llm.lines import remove_similar_lines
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


def brute_force(rows, threshold):
    p, q = Fraction(str(threshold)).as_integer_ratio()
    seen, removed_by_doc = [], {None: []}
    for doc_id, text in deduplicate_by_id(rows):
        removed_by_doc[doc_id] = []
        for line_no, line in enumerate((text or "").split("\n")):
            if words := set(split_words(line)):
                if any(
                    len(words & s) * (p + q) >= p * (len(words) + len(s)) for s in seen
                ):
                    removed_by_doc[doc_id].append(line_no)
                seen.append(words)
    for doc_id, text in rows:
        lines, removed = [] if text is None else text.split("\n"), set(
            removed_by_doc[doc_id]
        )
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, text and deduped_text, len(lines), removed_by_doc[doc_id]


def assert_matches_brute_force(spark, lines, threshold, rng):
    rng.shuffle(lines)
    rows = [(n - 50, "\n".join(lines[n : n + 7])) for n in range(0, len(lines), 7)]
    rows += edge_case_documents(100_000)
    result_df = remove_similar_lines(make_documents_df(spark, rows), threshold)
    actual = rows_of(result_df, "doc_id", "text", "n_lines", "removed_lines")
    assert actual == sort_rows(brute_force(rows, threshold))


@pytest.mark.parametrize("threshold", [0.8, 0.5, 1.0])
def test_line_dedup_matches_brute_force(spark, threshold):
    rng = random.Random(9)
    lines = ["", " ", "\r"] * 20
    for length in [*range(1, 30), 60, 150, 900, 2500]:
        base = generate_words(rng, length)
        for _ in range(20):
            variant = replace_random_words(
                rng, base, rng.randint(0, length // 5 + 1)
            ) + generate_words(rng, rng.randrange(2))
            lines.append(" ".join(rng.sample(variant, len(variant))))
    assert_matches_brute_force(spark, lines, threshold, rng)


def test_lines_of_frequent_words_match_across_posting_lists(spark):
    rng = random.Random(10)
    common_words = [f"w{n}" for n in range(22)]
    lines = [
        " ".join(rng.sample(common_words, rng.randint(4, 10))) for _ in range(1500)
    ]
    with settings(spark, NO_BROADCAST):
        assert_matches_brute_force(
            spark, [*lines, " ".join(common_words * 20_000)], 0.8, rng
        )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs_df = make_documents_df(spark, [(1, "a b\nb a\nc")]).withColumn(
        "n_lines", F.lit("stale")
    )
    row = remove_similar_lines(docs_df).first()
    assert list(row.asDict()) == [*docs_df.columns, "removed_lines"]
    assert (row.text, row.n_lines, row.kept, row.row) == ("a b\nc", 3, "other", "other")
