"""Render chat turns as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.chat_layouts import Turn
from comptoir.llm.tasks import Batches, Columns, map_partitions
from comptoir.sources.workers import ship_package

Span = tuple[int, int]

ROW_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening``, role, newline, text, ``closing``, newline.

    Special tokens in the text (both delimiters and the ``reserved`` strings) are escaped with a
    backslash after their first character, as are strings that already look escaped. This prevents
    text from injecting a turn, and is reversed by removing one backslash. Roles are percent-encoded.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        first_chars = {c[:1] for c in self._controls}
        suffixes = [c[1:] for c in self._controls]
        if (
            not all(suffixes)
            or "\\" in first_chars
            or (first_chars | {"\\", "\n"}) & set("".join(suffixes))
        ):
            raise ValueError(
                "a control string must begin with a character found nowhere inside one"
            )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.closing, *self.reserved

    def _inside_controls(self, escape_pattern: str) -> re.Pattern:
        patterns = (
            rf"{re.escape(c[0])}{escape_pattern}(?=\\*{re.escape(c[1:])})"
            for c in self._controls
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _patterns(self) -> tuple[re.Pattern, re.Pattern]:
        return self._inside_controls(""), self._inside_controls(r"\\")

    def escape(self, text: str) -> str:
        return self._patterns[0].sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._patterns[1].sub(lambda match: match[0][0], text)

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[Span]]:
        """Return the formatted text and its loss spans, as code point offsets."""
        segments, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{self.opening}{quote(role, safe='')}\n"
            body = self.escape(text)
            if role in self.trained_roles:
                spans.append((offset + len(header), offset + len(header) + len(body)))
            segments.append(f"{header}{body}{self.closing}\n")
            offset += len(segments[-1])
        return "".join(segments), spans

    def parse(self, formatted: str) -> list[Turn]:
        """Parse text from :meth:`render` back into turns. Raise ``ValueError`` if malformed."""
        *segments, remainder = formatted.split(f"{self.closing}\n")
        if remainder or not all(
            segment.startswith(self.opening) for segment in segments
        ):
            raise ValueError("not a sequence of turns")
        turns = (
            segment.removeprefix(self.opening).split("\n", 1) for segment in segments
        )
        return [(unquote(role), self.unescape(body)) for role, body in turns]


_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RENDERED_TYPE = pa.struct({"formatted": pa.string(), "loss_spans": _SPANS_TYPE})


def apply_chat_template(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each row's ``turns`` and add ``formatted`` and ``loss_spans`` (start, end) columns.

    Loss spans cover only the text of turns in ``trained_roles``. Output from consecutive rows can
    be concatenated, so arbitrarily long conversations can be split across rows. Null turns produce
    an empty string, and a null role or text is treated as empty. Rows are formatted independently,
    so duplicates are preserved and empty input produces empty output. The two output columns
    overwrite any existing columns with the same names; all other columns are preserved.
    """
    ship_package(chats.sparkSession)

    def normalize_turns(turns: list[dict] | None) -> Iterator[Turn]:
        return (
            (turn["role"] or "", turn["text"] or "") for turn in turns or () if turn
        )

    @F.arrow_udf("formatted string, loss_spans array<struct<start: long, end: long>>")
    def render(batch: pa.Array) -> pa.Array:
        return pa.array(
            [template.render(normalize_turns(turns)) for turns in batch.to_pylist()],
            _RENDERED_TYPE,
        )

    rendered = render("turns")
    return chats.withColumns({name: rendered[name] for name in _RENDERED_TYPE.names})


def _digest_conversation(
    template: ChatTemplate, conv_id: int | None, parts: Iterable[dict]
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted = part["formatted"] or ""
        formatted_chars += len(formatted)
        for role, text in template.parse(formatted):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"] or ():
            text = template.unescape(formatted[span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _digest_partition(template: ChatTemplate, batches: Batches) -> Iterator[Columns]:
    parts = (part for batch in batches for part in batch.to_pylist())
    digests = (
        _digest_conversation(template, *group)
        for group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, ROW_BATCH_SIZE)):
        yield [list(column) for column in zip(*rows)]


def conversation_digests(
    formatted_chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted training text and compute checksums and counts per ``conv_id``.

    Rows are hashed incrementally in ``part`` order, so a conversation never has to fit in memory.
    The result contains ``n_turns``, ``turns_sha256`` (over each turn's role and text, both
    newline-terminated), ``loss_chars`` and ``loss_sha256`` (over the unescaped text in the loss
    spans), and ``formatted_chars``. Rows with a null ``conv_id`` are grouped as one conversation.
    """
    parts = formatted_chats.select(
        F.col("conv_id").cast("long"), "part", "formatted", "loss_spans"
    )
    sorted_parts = (
        parts.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .drop("part")
    )
    schema = """
        conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long"""
    return map_partitions(sorted_parts, partial(_digest_partition, template), schema)
