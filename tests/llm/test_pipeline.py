import random

import pytest
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

import corpus_pipeline
from comptoir.llm.queries import BYTE_BPE
from comptoir.llm.tables import SCHEMAS
from comptoir.llm.tasks import materialize_and_clean_shuffle
from comptoir.llm.tokenizing import resolve_tokenizer_path
from comptoir.sources.tables import from_rows
from corpus_pipeline import STAGES
from tests.compare import rows_of
from tests.llm.corpora import generate_words, with_clashing_columns


def test_each_stage_drops_expected_rows_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(16)
    texts = {n: " ".join(generate_words(rng, 300)) for n in range(80)}
    footer = " ".join(generate_words(rng, 12))
    item = " ".join(generate_words(rng, 30))
    clean_texts = dict(texts) | {0: f"{texts[0]}\n{footer}"}
    texts |= {n: f"{texts[n]}\n{footer}" for n in (0, 1, 2)}
    texts |= {100: None, 101: "too short", 102: texts[5].upper(), None: texts[6]}
    texts[200] = texts[7]
    words = texts[8].split(" ")
    texts[300] = " ".join(words[:150]) + "\n" + " ".join(words[150:])
    texts[400] = " ".join([*generate_words(rng, 130), item, *generate_words(rng, 130)])
    from_rows(spark, [(1, item)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    rows = [
        (n, text, "en", None, text and len(text))
        for n, text in [*texts.items(), (9, texts[9])]
    ]
    docs_df = with_clashing_columns(from_rows(spark, rows, SCHEMAS["documents"]))
    schema, remaining_ids = docs_df.dtypes, set(texts)
    for (_, stage), dropped_ids in zip(
        STAGES, [{100, 101, 102, None}, {200}, {300}, {400}]
    ):
        docs_df, remaining_ids = (
            materialize_and_clean_shuffle(stage(spark, docs_df, str(tmp_path))),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == schema
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    expected = sorted([*clean_texts.items(), (9, clean_texts[9])])
    assert rows_of(docs_df, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected
    ]

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    encoded = rows_of(
        STAGES[-1][1](spark, docs_df, str(tmp_path)), "doc_id", "token_ids"
    )
    assert encoded == [(n, tokenizer.encode(text).ids) for n, text in expected]


def test_stages_handle_texts_with_many_lines_or_no_whitespace(spark, tmp_path):
    lines = [f"line{i} x{i} y{i}" for i in range(60_000)]
    texts = [
        (1, "\n".join(lines + lines[:10])),
        (2, "".join(generate_words(random.Random(17), 100_000))),
    ]
    from_rows(spark, [], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    docs_df = from_rows(
        spark, [(*row, None, None, None) for row in texts], SCHEMAS["documents"]
    )
    assert rows_of(STAGES[0][1](spark, docs_df, str(tmp_path)), "doc_id") == [(1,)]
    for _, stage in STAGES[1:]:
        docs_df = materialize_and_clean_shuffle(stage(spark, docs_df, str(tmp_path)))

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    expected = [
        (1, tokenizer.encode("\n".join(lines)).ids),
        (2, tokenizer.encode(texts[1][1]).ids),
    ]
    assert rows_of(docs_df, "doc_id", "token_ids") == expected


def test_resumes_after_failure_and_restarts_when_input_changes(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def apply(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.where(condition)

        return name, apply

    def run_pipeline(last_condition):
        stages = [make_stage("first", "doc_id > 0"), make_stage("last", last_condition)]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return rows_of(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/target"), "doc_id"
        )

    def append_rows(table, rows):
        writer = from_rows(spark, rows, SCHEMAS[table]).write
        writer.mode("append").parquet(f"{tmp_path}/{table}.parquet")

    append_rows("benchmark", [])
    append_rows("documents", [(n, "text", None, None, 4) for n in range(3)])
    with pytest.raises(PySparkException):
        run_pipeline("assert_true(doc_id < 2) IS NULL")
    assert run_pipeline("true") == run_pipeline("true") == [(1,), (2,)]
    assert started_stages == ["first", "last", "last"]
    append_rows("documents", [(3, "text", None, None, 4)])
    assert run_pipeline("true") == [(1,), (2,), (3,)]
