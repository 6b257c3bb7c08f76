import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from comptoir.llm import stream_vbyte
from comptoir.llm.queries import WORD_BPE
from comptoir.llm.token_files import read_token_files, unpack_blocks, write_token_files
from comptoir.llm.tokenizing import ENCODING_TASK_OPTIONS, resolve_tokenizer_path
from tests.compare import settings as session_settings
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    generate_words,
)


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
@settings(deadline=None, database=None, derandomize=True)
def test_stream_vbyte_round_trips_all_bit_widths(numbers):
    control, data = stream_vbyte.encode(np.array(numbers, np.uint32))
    assert stream_vbyte.decode(control, data, len(numbers)).tolist() == numbers


def test_stream_vbyte_separates_control_and_data_bytes():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    rng = random.Random(7)
    output_dir = tmp_path_factory.mktemp("token files")
    rows = [
        (n * 2**33, " ".join(generate_words(rng, rng.randrange(300))))
        for n in range(-40, 40)
    ]
    rows += edge_case_documents(5)
    rng.shuffle(rows)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, rows),
            resolve_tokenizer_path(WORD_BPE),
            str(output_dir),
            end_id=2,
        )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    encoded = [
        (n, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for n, t in rows
    ]
    return output_dir, encoded


def test_files_contain_all_documents_sorted_by_id(spark, dataset):
    output_dir, expected = dataset
    rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(ids) for _, ids in actual[:-1]]),
    ]


def test_files_sorted_by_name_form_one_stream_of_frequency_ranks(dataset):
    output_dir, expected = dataset
    paths = sorted(output_dir.glob("*.tokens"))
    blocks = [
        block for path in paths for block in unpack_blocks(np.fromfile(path, np.uint8))
    ]
    ranks = np.concatenate([block.values for _, _, block in blocks])
    counts = Counter(token for _, ids in expected for token in ids)
    assert len(paths) > 1 and [b[0] for b in blocks] == sorted(b[0] for b in blocks)
    assert np.bincount(ranks).tolist() == sorted(counts.values(), reverse=True)
    assert sum(path.stat().st_size for path in paths) < 1.6 * len(ranks)


def test_splits_large_partition_into_size_limited_files(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(ENCODING_TASK_OPTIONS, "batch_bytes", 1)
    docs_df = make_documents_df(spark, [(n, "one two three") for n in range(100)])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs_df,
            resolve_tokenizer_path(WORD_BPE),
            str(tmp_path),
            end_id=2,
            file_tokens=40,
        )
    assert sorted(int(path.stem) for path in tmp_path.glob("*.tokens")) == list(
        range(0, 400, 40)
    )
    offsets = read_token_files(spark, str(tmp_path)).select("doc_id", "start").collect()
    assert sorted(offsets) == [(n, 4 * n) for n in range(100)]


def test_detects_corrupted_file(dataset):
    # Deliberately corrupt a valid file by truncating either end or inverting its last byte.
    content = np.fromfile(min(dataset[0].glob("*.tokens")), np.uint8)
    for corrupted in content[:-1], content[1:], np.append(content[:-1], ~content[-1]):
        with pytest.raises(ValueError):
            list(unpack_blocks(corrupted))


def test_rejects_overwrite_and_read_of_incomplete_dataset(spark, dataset, tmp_path):
    with pytest.raises(FileExistsError):
        write_token_files(
            make_documents_df(spark, []),
            resolve_tokenizer_path(WORD_BPE),
            str(dataset[0]),
            end_id=2,
        )
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
