import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from comptoir.llm.arrays import Ragged
from comptoir.llm.bpe import (
    split_into_chunks,
    decode_documents,
    encode_documents,
    repair_chunk_boundaries,
)
from comptoir.llm.queries import BYTE_BPE, WORD_BPE
from comptoir.llm.tokenizing import Encoder, WordCache, resolve_tokenizer_path
from comptoir.sources.tables import from_rows
from tests.compare import rows_of
from tests.llm.corpora import (
    make_documents_df,
    sort_rows,
    edge_case_documents,
    generate_words,
)

FRAGMENTS = [
    *" \n\t\r\u00a0\u0085\u2003\u3000\x00\x1c\u0301'.,!~<|>_İΣé日🙂a1",
    *(
        "  ",
        " the",
        "ing",
        "'s",
        "'ll",
        "2024",
        " ~",
        "<|endoftext|>",
        "<|startoftext|>",
        "a" * 40,
    ),
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=150).map("".join), max_size=6
)
HYPOTHESIS_SETTINGS = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoders() -> dict[str, Encoder]:
    configs = {
        name: Path(resolve_tokenizer_path(name)).read_text()
        for name in (BYTE_BPE, WORD_BPE)
    }
    no_regex_config = json.loads(configs[BYTE_BPE])
    no_regex_config["pre_tokenizer"]["use_regex"] = False
    return {
        name: Encoder(config)
        for name, config in (configs | {"unsplit": json.dumps(no_regex_config)}).items()
    }


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, "unsplit"])
@given(texts=EDGE_CASE_TEXTS)
@HYPOTHESIS_SETTINGS
def test_per_word_encoding_matches_reference_tokenizer(encoders, name, texts):
    encoder = encoders[name]
    token_ids = encoder.encode(Ragged.from_bytes(pa.array(texts, pa.string())))
    assert [row.tolist() for row in token_ids] == [
        reference_token_ids(encoder.tokenizer, text) for text in texts
    ]


def test_latin1_words_use_fast_path_and_match_reference_tokenizer(
    encoders, monkeypatch
):
    encoder = encoders[WORD_BPE]
    rng = random.Random(6)
    # Random synthetic strings drawn from whitespace, printable ASCII and Latin-1 letters.
    code_points = [
        9,
        10,
        13,
        *range(32, 127),
        *range(192, 215),
        *range(216, 247),
        *range(248, 256),
    ]
    fragments = [
        *map(chr, code_points),
        *" " * 30,
        "'s",
        "'T",
        "'re",
        "'VE",
        "'m",
        "'ll",
        "'d",
        "the",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(2_000)
    ]
    monkeypatch.setattr(
        encoder, "encode_plainly", lambda _: pytest.fail("took the slow way")
    )
    token_ids = encoder.encode(Ragged.from_bytes(pa.array(texts)))
    assert [row.tolist() for row in token_ids] == [
        reference_token_ids(encoder.tokenizer, text) for text in texts
    ]


def test_word_cache_stores_only_short_words_up_to_capacity():
    cache = WordCache(capacity=3)
    words = pa.array([b"a", b"x" * 33, b"a\0", b"b", b"c"])
    assert cache.recall(words).null_count == 5
    cache.learn(words[:3], pa.array([b"1", b"2", b""]))
    cache.learn(words[3:], pa.array([b"4", b"5"]))
    assert cache.recall(words[::-1]).to_pylist() == [None, b"4", b"", None, b"1"]


@pytest.mark.parametrize("name", [BYTE_BPE, "unsplit"])
def test_repairs_tokens_split_at_chunk_boundaries(encoders, name):
    encoder, rng = encoders[name], random.Random(3)
    raw_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(600)
    ]
    expected = [reference_token_ids(encoder.tokenizer, text) for text in raw_texts]
    texts = Ragged.from_bytes(pa.array(raw_texts))
    chunks = split_into_chunks(texts, 24)
    token_ids = encoder.encode(chunks).values
    assert len(token_ids) > sum(map(len, expected))
    assert [
        row.tolist()
        for row in repair_chunk_boundaries(encoder, texts, chunks, token_ids)
    ] == expected


def test_chunk_boundaries_are_content_defined():
    passage = " ".join(generate_words(random.Random(4), 3000))
    original_chunks, shifted_chunks = (
        set(map(bytes, split_into_chunks(Ragged.from_bytes(pa.array(texts)), 256)))
        for texts in ([passage], ["before", f"a new opening {passage}"])
    )
    assert len(original_chunks) > 30 and len(original_chunks - shifted_chunks) <= 2


def test_document_encoding_matches_reference_and_reuses_shared_chunks(spark):
    rng = random.Random(5)
    path = resolve_tokenizer_path(BYTE_BPE)
    passage = "".join(rng.choices(FRAGMENTS, k=2000))
    rows = [
        (n, " ".join(generate_words(rng, n)) + passage) for n in range(30)
    ] + edge_case_documents(100)
    encoded_df = encode_documents(
        make_documents_df(spark, rows), path, chunk_bytes=128, decode=True
    )
    result = encoded_df.collect()
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, text or "", reference_token_ids(tokenizer, text))
        for doc_id, text in rows
    ]
    assert sort_rows((r.doc_id, r.decoded, r.token_ids) for r in result) == sort_rows(
        expected
    )
    assert rows_of(decode_documents(encoded_df, path)) == sort_rows(
        row[:2] for row in expected
    )
    for row in result:
        has_shared_passage = row.doc_id is not None and row.doc_id < 30
        assert (
            row.reused_bytes > 0.8 * len(passage.encode())
            if has_shared_passage
            else row.reused_bytes == 0
        )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = random.Random(6)
    path = resolve_tokenizer_path(BYTE_BPE)
    rows = [(n, rng.choices([*range(300), 50256, 60000], k=400)) for n in range(5)]
    expected = [
        (n, Tokenizer.from_file(path).decode(token_ids, False)) for n, token_ids in rows
    ]
    encoded_df = from_rows(
        spark, [*rows, (8, None), (9, [None, -1])], "doc_id long, token_ids array<int>"
    )
    assert rows_of(decode_documents(encoded_df, path)) == [*expected, (8, ""), (9, "")]


def test_rejects_lossy_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(make_documents_df(spark, []), resolve_tokenizer_path(WORD_BPE))
