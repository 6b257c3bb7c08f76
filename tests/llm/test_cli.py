import json
import random
from itertools import count

import pytest

from comptoir.llm.cli import main
from comptoir.llm.queries import BYTE_BPE
from comptoir.llm.token_files import read_token_files
from comptoir.llm.tokenizing import resolve_tokenizer_path
from comptoir.sources.tables import from_rows
from tests.compare import rows_of
from tests.llm.corpora import generate_words

FIRST, OTHER = (" ".join(generate_words(random.Random(seed), 60)) for seed in (1, 2))
NOTICE = "Released under the MIT License."
TEXTS = list(enumerate([FIRST, FIRST, OTHER, NOTICE]))


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: f"{tmp_path}/{next(counter)}"


@pytest.fixture
def table(spark, new_path):
    def write_table(rows, schema):
        from_rows(spark, rows, schema).coalesce(1).write.parquet(path := new_path())
        return path

    return write_table


@pytest.fixture
def docs(table):
    rows = [
        (doc_id, text, "en", "web", "tools", f"{doc_id}.txt") for doc_id, text in TEXTS
    ]
    schema = (
        "doc_id long, text string, lang string, source string, repo string, path string"
    )
    return table(rows, schema)


@pytest.fixture
def run(spark, new_path):
    def run_command(command, input_path, *options):
        assert main([command, input_path, output_path := new_path(), *options]) == 0
        return output_path

    return run_command


@pytest.mark.parametrize(
    "command, options, column, expected",
    [
        ("remove-passages", ["--window=10"], "text", [FIRST, "", OTHER, NOTICE]),
        ("remove-lines", [], "text", [FIRST, "", OTHER, NOTICE]),
        ("group-duplicates", ["--threshold=0.6"], "class_id", [0, 0, 2, 3]),
        ("judge-quality", ["--min-words=6"], "kept", [True, True, True, False]),
        ("scan-licenses", [], "license", [None, None, None, "MIT"]),
    ],
)
def test_document_commands_write_expected_output(
    spark, run, docs, command, options, column, expected
):
    result = spark.read.parquet(run(command, docs, *options))
    assert rows_of(result, "doc_id", column) == list(enumerate(expected))


def test_find_leaks_flags_contaminated_documents(spark, run, docs, table):
    benchmark_path = table([(9, OTHER)], "item_id long, text string")
    result = spark.read.parquet(run("find-leaks", docs, "--benchmark", benchmark_path))
    assert rows_of(result.where("contaminated"), "doc_id", "item_ids") == [(2, [9])]


def test_filter_urls_uses_blocklist_and_labels(spark, run, table, tmp_path):
    # Synthetic URLs.
    (rules_path := tmp_path / "rules.csv").write_text("spam.example,/,block\n")
    labels = [
        (f"http://h{n}.example/{('news', 'casino')[n % 2]}", n % 2 == 1)
        for n in range(40)
    ]
    urls = [
        "http://www.spam.example/",
        "http://new.example/casino",
        "http://new.example/news",
    ]
    options = (
        f"--rules={rules_path}",
        f"--labels={table(labels, 'url string, blocked boolean')}",
    )
    output_path = run(
        "filter-urls", table(enumerate(urls), "page_id long, url string"), *options
    )
    verdicts = rows_of(spark.read.parquet(output_path), "page_id", "verdict")
    assert verdicts == [(0, "block"), (1, "block"), (2, "allow")]


def test_format_chats_reads_json_lines(spark, run, tmp_path):
    # One synthetic exchange and one malformed JSON line.
    lines = json.dumps({"prompt": "Hi", "completion": "Hello"}), "broken"
    (input_path := tmp_path / "chats.jsonl").write_text("\n".join(lines))
    result = spark.read.parquet(run("format-chats", str(input_path)))
    formatted = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert rows_of(result, "layout", "formatted") == [
        (None, ""),
        ("prompt_completion", formatted),
    ]


def test_encoding_round_trips_and_token_file_sizes_match(spark, run, docs):
    tokenizer_option = f"--tokenizer={resolve_tokenizer_path(BYTE_BPE)}"
    encoded_path = run("encode", docs, tokenizer_option)
    assert (
        rows_of(spark.read.parquet(run("decode", encoded_path, tokenizer_option)))
        == TEXTS
    )
    token_files_df = read_token_files(
        spark, run("write-tokens", docs, tokenizer_option, "--end-id=50256")
    )
    expected_sizes = spark.read.parquet(encoded_path).selectExpr(
        "doc_id", "4 * size(token_ids) + 4"
    )
    assert rows_of(token_files_df.selectExpr("doc_id", "length(token_ids)")) == rows_of(
        expected_sizes
    )


def test_does_not_overwrite_existing_output(spark, docs):
    assert main(["remove-lines", docs, docs]) == 1
    assert rows_of(spark.read.parquet(docs), "doc_id", "text") == TEXTS
