import hashlib
import random
import zlib

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from comptoir.jobs import get_reference_sql
from comptoir.llm import queries
from comptoir.llm.tables import SCHEMAS, read_table
from comptoir.llm.tokenizing import resolve_tokenizer_path
from comptoir.sources.tables import from_rows
from tests.compare import assert_same_table, rows_of
from tests.llm.corpora import generate_words


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_sample(spark, sample_dir, tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows_of(
        read_table(spark, sample_dir, "documents"), "doc_id", "text"
    ):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        yield doc_id, ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_substring_dedup_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(
        get_reference_sql(queries.substring_dedup)
    ).to_arrow_table()
    assert_same_table(queries.substring_dedup(spark, sample_dir).toArrow(), expected)


def test_bpe_digests_match_reference_tokenizer(spark, sample_dir):
    assert rows_of(queries.bpe_round_trip(spark, sample_dir).drop("reused_bytes")) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encode_sample(spark, sample_dir, queries.BYTE_BPE)
    ]


def test_token_file_checksums_match_reference_tokenizer(spark, sample_dir):
    expected, start = [], 0
    for doc_id, ids, _ in encode_sample(spark, sample_dir, queries.WORD_BPE):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 2], "<u4")))
        )
        start += len(ids) + 1
    assert rows_of(queries.token_file_index(spark, sample_dir)) == expected


def test_jobs_use_benchmark_answers_when_present(spark, tmp_path):
    # Paraphrase a synthetic question by replacing every other word.
    question = [f"q{i}" for i in range(30)]
    paraphrase = " ".join(word if i % 2 else "other" for i, word in enumerate(question))
    filler = " ".join(generate_words(random.Random(18), 5_000))
    rows = [
        (n, f"{filler} {paraphrase} it is {41 + n}", None, None, None) for n in range(2)
    ]
    docs_df = from_rows(spark, rows, SCHEMAS["documents"])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df = from_rows(
        spark, [(7, " ".join(question), 42)], "item_id int, text string, answer int"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    result_df = queries.benchmark_decontamination(spark, str(tmp_path))
    assert rows_of(result_df, "doc_id", "item_ids") == [(0, []), (1, [7])]
    assert (
        rows_of(corpus_pipeline.drop_contaminated(spark, docs_df, str(tmp_path)))
        == rows[:1]
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name, schema in SCHEMAS.items():
        from_rows(spark, [], schema).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job",
    [
        queries.substring_dedup,
        queries.token_file_index,
        queries.url_filter,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, empty_corpus, job):
    result_df = job(spark, empty_corpus)
    assert result_df.columns and result_df.collect() == []
