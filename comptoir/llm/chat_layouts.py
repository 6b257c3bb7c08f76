"""Normalize chat records from different layouts into canonical turns using schema fingerprints.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].content[].text``.
The best-matching layout is cached per fingerprint. Layouts are declarative mappings from fields to
turns, so supporting a new dataset only requires a new layout entry.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.sources.workers import ship_package

Turn = tuple[str, str]

FINGERPRINT_CACHE_SIZE = 100_000


def field_paths(value: object, path: str = "") -> set[str]:
    """Return the paths of all non-null fields. ``[]`` denotes any array element."""
    if isinstance(value, dict):
        children = [
            (child, f"{path}.{key}" if path else key) for key, child in value.items()
        ]
    else:
        children = (
            [(child, f"{path}[]") for child in value] if isinstance(value, list) else []
        )
    paths = {path} if path and value is not None else set()
    return paths.union(*(field_paths(*child) for child in children))


def fingerprint(paths: set[str]) -> str:
    """Hash a set of field paths, independently of values, field order and array lengths."""
    return xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())


def _extract_values(record: object, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        key = segment.removesuffix("[]")
        values = [value.get(key) for value in values if isinstance(value, dict)]
        if key != segment:
            values = [
                item for value in values if isinstance(value, list) for item in value
            ]
    return values


def _extract_texts(record: object, paths: Sequence[str]) -> list[str]:
    """Extract strings, numbers and booleans at ``paths`` as text. Lone surrogates become ``?``."""
    values = (value for path in paths for value in _extract_values(record, path))
    scalars = (value for value in values if isinstance(value, str | int | float))
    texts = (
        value if isinstance(value, str) else json.dumps(value) for value in scalars
    )
    return [text.encode(errors="replace").decode() for text in texts]


@dataclass(frozen=True)
class FieldTurnExtractor:
    """Extracts one fixed-role turn if any field is present, joining texts with a blank line."""

    role: str
    paths: tuple[str, ...]

    def turns(self, record: dict) -> Iterator[Turn]:
        if texts := _extract_texts(record, self.paths):
            yield self.role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class MessageTurnExtractor:
    """Extracts one turn per array element. ``role`` and ``text`` are paths within the element."""

    array: str
    role: str
    text: tuple[str, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: dict) -> Iterator[Turn]:
        for message in _extract_values(record, self.array):
            if isinstance(message, dict):
                role = "".join(_extract_texts(message, [self.role]))
                yield self.roles.get(role, role), "".join(
                    _extract_texts(message, self.text)
                )


@dataclass(frozen=True)
class Layout:
    """Matches records with all ``required`` paths; ``parts`` extract their turns in order."""

    name: str
    required: tuple[str, ...]
    parts: tuple[FieldTurnExtractor | MessageTurnExtractor, ...]


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    extractors = (
        _SYSTEM,
        FieldTurnExtractor("user", prompt_paths),
        FieldTurnExtractor("assistant", (response_path,)),
    )
    return Layout(name, (prompt_paths[0], response_path), extractors)


_SYSTEM = FieldTurnExtractor("system", ("system", "system_prompt"))

LAYOUTS = (
    Layout(
        "messages",
        ("messages[]",),
        (
            _SYSTEM,
            MessageTurnExtractor("messages[]", "role", ("content", "content[].text")),
        ),
    ),
    Layout(
        "speakers",
        ("conversations[].from",),
        (
            _SYSTEM,
            MessageTurnExtractor(
                "conversations[]",
                "from",
                ("value",),
                {"human": "user", "gpt": "assistant"},
            ),
        ),
    ),
    Layout(
        "parts",
        ("contents[].parts",),
        (
            MessageTurnExtractor(
                "contents[]", "role", ("parts[].text",), {"model": "assistant"}
            ),
        ),
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)

_CONVERTED_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})),
    }
)


def _convert_record(
    layouts: Sequence[Layout], layout_cache: dict, raw_json: str | None
) -> tuple:
    try:
        record = json.loads(raw_json or "")
        paths = field_paths(record)
    except (ValueError, RecursionError):
        return None, None, None
    key = fingerprint(paths)
    if key not in layout_cache:
        if len(layout_cache) == FINGERPRINT_CACHE_SIZE:
            layout_cache.clear()
        matches = (layout for layout in layouts if paths.issuperset(layout.required))
        layout_cache[key] = max(
            matches, key=lambda layout: len(layout.required), default=None
        )
    if (layout := layout_cache[key]) is None:
        return key, None, None
    return (
        key,
        layout.name,
        [turn for extractor in layout.parts for turn in extractor.turns(record)],
    )


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse each JSON ``record`` and add ``fingerprint``, ``layout`` and ``turns`` (role, text).

    The matching layout with the most required paths is used, with ties going to the first listed.
    Unmatched records are kept with null layout and turns; count them by fingerprint to identify
    missing layouts. Null or malformed JSON also has a null fingerprint. A null message role or text
    becomes an empty string. Rows are converted independently, so duplicates are preserved and empty
    input produces empty output. The three output columns overwrite any existing columns with the
    same names; all other columns are preserved.
    """
    ship_package(records.sparkSession)

    @F.arrow_udf(
        "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    )
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache: dict[str, Layout | None] = {}
        for texts in batches:
            yield pa.array(
                [_convert_record(layouts, layout_cache, t) for t in texts.to_pylist()],
                _CONVERTED_TYPE,
            )

    converted = convert(F.make_valid_utf8("record"))
    return records.withColumns(
        {name: converted[name] for name in _CONVERTED_TYPE.names}
    )
