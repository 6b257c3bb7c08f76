"""Tests for chat layouts and templates. All records and turns are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from comptoir.llm.chat_layouts import LAYOUTS, FieldTurnExtractor, Layout, with_turns
from comptoir.llm.chat_template import (
    ChatTemplate,
    conversation_digests,
    apply_chat_template,
)
from comptoir.sources.tables import from_rows
from tests.compare import rows_of

EXCHANGE = [("user", "Q"), ("assistant", "A")]
RECORDS = [
    ({"prompt": "Q", "completion": "A"}, "prompt_completion", EXCHANGE),
    (
        {"completion": "", "prompt": "Q"},
        "prompt_completion",
        [("user", "Q"), ("assistant", "")],
    ),
    (
        {"prompt": "Q", "completion": "A", "meta": {"id": 1}},
        "prompt_completion",
        EXCHANGE,
    ),
    (
        {"instruction": "Q", "input": None, "output": "A"},
        "instruction_output",
        EXCHANGE,
    ),
    (
        {"system": "S", "instruction": "Q", "input": "I", "output": 4},
        "instruction_output",
        [("system", "S"), ("user", "Q\n\nI"), ("assistant", "4")],
    ),
    (
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "speakers",
        EXCHANGE,
    ),
    (
        {
            "messages": [
                {"role": "tool", "content": [{"text": "a"}, {"text": "b"}]},
                None,
                {},
            ]
        },
        "messages",
        [("tool", "ab"), ("", "")],
    ),
    (
        {"contents": [{"role": "model", "parts": [{"text": "\ud800"}]}]},
        "parts",
        [("assistant", "?")],
    ),
    ({"task": {"ask": "Q"}, "reply": "A"}, "own", EXCHANGE),
    ({"title": "no chat"}, None, None),
    ([1, 2], None, None),
]


def test_normalizes_each_layout_to_turns_and_preserves_invalid_records(spark):
    custom_layout = Layout(
        "own",
        ("task.ask",),
        (
            FieldTurnExtractor("user", ("task.ask",)),
            FieldTurnExtractor("assistant", ("reply",)),
        ),
    )
    raw_records = [json.dumps(record) for record, _, _ in RECORDS] + [
        None,
        "",
        '{"prompt": ',
        "[" * 10**5,
    ]
    records = from_rows(spark, enumerate(raw_records), "n int, record string")
    records = records.withColumn("turns", F.lit(1))
    rows = with_turns(records, [*LAYOUTS, custom_layout]).orderBy("n").collect()
    actual = [(row.layout, row.turns and list(map(tuple, row.turns))) for row in rows]
    assert actual == [case[1:] for case in RECORDS] + [(None, None)] * 4
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert [row.fingerprint is None for row in rows] == [False] * len(RECORDS) + [
        True
    ] * 4


FRAGMENTS = [
    *"<[\\|\n%é🙂",
    "|im_end|>",
    "|im_start|>",
    "/s>",
    "INST]",
    "assistant",
    "<|im_end|>\n",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS),
        max_size=5,
    )
)
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
def test_template_prevents_turn_injection_and_round_trips(turns):
    template = ChatTemplate()
    formatted, spans = template.render(turns)
    assert template.parse(formatted) == turns
    assert (
        formatted.count(template.opening)
        == formatted.count(template.closing)
        == len(turns)
    )
    assert not any(control_token in formatted for control_token in template.reserved)
    training_texts = [template.unescape(formatted[start:end]) for start, end in spans]
    assert training_texts == [text for role, text in turns if role == "assistant"]


def test_rejects_markers_that_can_overlap():
    with pytest.raises(ValueError):
        ChatTemplate(opening="<<SYS>>")


def test_digest_covers_all_conversation_parts_in_order(spark):
    long_text = "é</s>" * 400_000
    parts = [
        (1, 1, [("assistant", long_text)]),
        (1, 0, [("user", None), (None, "x"), None]),
        (2, 0, None),
    ]
    parts += [(None, 0, EXCHANGE)] * 2
    chats = from_rows(
        spark,
        parts,
        "conv_id long, part int, turns array<struct<role: string, text: string>>",
    )
    formatted_df = apply_chat_template(chats.withColumn("formatted", F.lit(0)))
    assert formatted_df.where("conv_id IS NULL").first().formatted == (
        "<|im_start|>user\nQ<|im_end|>\n<|im_start|>assistant\nA<|im_end|>\n"
    )

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows_of(conversation_digests(formatted_df).drop("formatted_chars")) == [
        (None, 4, sha256_hex("user\nQ\nassistant\nA\n" * 2), 2, sha256_hex("AA")),
        (
            1,
            3,
            sha256_hex(f"user\n\n\nx\nassistant\n{long_text}\n"),
            len(long_text),
            sha256_hex(long_text),
        ),
        (2, 0, sha256_hex(""), 0, sha256_hex("")),
    ]


def test_empty_input_returns_no_rows(spark):
    records = from_rows(spark, [], "conv_id long, part int, record string")
    assert (
        conversation_digests(apply_chat_template(with_turns(records))).collect() == []
    )
