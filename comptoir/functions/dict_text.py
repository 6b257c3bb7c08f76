"""Serialize and parse flat records of integers and strings as Python dict literals.

The contact topic carries ``{'client_id': 7, 'email': None, 'name': "D'Azil"}``, which is not valid
JSON. Character-level processing is limited to strings that need escaping or unescaping.
"""

import re
import sys
from functools import cache
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Maps the character after a backslash in a Python string literal to its unescaped value.
SHORT_ESCAPES = {
    "\n": "",
    "\\": "\\",
    "'": "'",
    '"': '"',
    "a": "\a",
    "b": "\b",
    "f": "\f",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "v": "\v",
}

# Regexes for Python literals. Surrogates are rejected because UTF-8 cannot encode them.
# Possessive quantifiers prevent long strings from overflowing the regex engine's stack.
_BASIC_PLANE = r"(?![dD][89a-fA-F])\p{XDigit}{4}"
_ESCAPE = (
    rf"\\(?:[0-7]{{1,3}}|x\p{{XDigit}}{{2}}|(?:u|U0000){_BASIC_PLANE}"
    r"|U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4}|N\{\p{Alnum}[\p{Alnum} -]*+\}|[^xuUN\x00])"
)
_STRING = "|".join(
    rf"{quote}(?:[^{quote}\\\n\r\x00]++|{_ESCAPE})*+{quote}" for quote in "'\""
)
_INTEGER = r"-?(?:0|[1-9][0-9]*+)"


def _is_string_field(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)


def _literal_map(entries: dict[str, str]) -> Column:
    return F.create_map(*(F.lit(text) for entry in entries.items() for text in entry))


@cache
def _printable_pattern() -> str:
    """Build a regex character class for the characters Python considers printable.

    Uses Python's Unicode tables because the JVM's may be older.
    """
    ranges = []
    for is_printable, group in groupby(
        range(sys.maxunicode + 1), lambda cp: chr(cp).isprintable()
    ):
        if is_printable:
            code_points = list(group)
            ranges.append(rf"\x{{{code_points[0]:x}}}-\x{{{code_points[-1]:x}}}")
    return f"[{''.join(ranges)}]"


def _escape_unprintable(character: Column) -> Column:
    code_point = F.conv(F.hex(F.encode(character, "UTF-32")), 16, 10).cast("int")
    hex_escape = (
        F.when(code_point <= 0xFF, F.format_string(r"\x%02x", code_point))
        .when(code_point <= 0xFFFF, F.format_string(r"\u%04x", code_point))
        .otherwise(F.format_string(r"\U%08x", code_point))
    )
    short_escape = _literal_map({"\t": r"\t", "\n": r"\n", "\r": r"\r"})[character]
    is_printable = character.between(" ", "~") | character.rlike(_printable_pattern())
    return F.when(is_printable, character).otherwise(
        F.coalesce(short_escape, hex_escape)
    )


def _quote(text: Column) -> Column:
    use_double_quotes = text.contains("'") & ~text.contains('"')
    body = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    quoted = F.when(
        use_double_quotes, F.concat(F.lit('"'), body, F.lit('"'))
    ).otherwise(
        F.concat(F.lit("'"), F.replace(body, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )
    escaped = F.array_join(F.transform(F.split(quoted, ""), _escape_unprintable), "")
    return F.when(text.rlike(r"[\p{C}\p{Z}&&[^ ]]"), escaped).otherwise(quoted)


def to_dict_text(schema: StructType) -> Column:
    """Serialize the columns in ``schema`` as a dict literal, matching Python's ``repr`` exactly."""
    entries = []
    for field in schema:
        value = F.col(field.name)
        literal = _quote(value) if _is_string_field(field) else value.cast("string")
        entries.append(
            F.concat(F.lit(f"{field.name!r}: "), F.coalesce(literal, F.lit("None")))
        )
    return F.concat(F.lit("{"), F.concat_ws(", ", *entries), F.lit("}"))


def _lookup_code_point(name: Column) -> Column:
    """Return the code point for a Unicode character name, or null if the name is unknown."""
    return F.try_reflect(F.lit("java.lang.Character"), F.lit("codePointOf"), name).cast(
        "int"
    )


def _has_valid_unicode_names(text: Column) -> Column:
    names = F.array_remove(
        F.regexp_extract_all(text, F.lit(r"(?s)\\(?:N\{([^}]*+)|.)"), 1), ""
    )
    return ~text.contains("\\N") | F.forall(
        names, lambda name: _lookup_code_point(name).isNotNull()
    )


def _unescape(piece: Column) -> Column:
    escape_type = F.substring(piece, 2, 1)
    hex_code = (
        F.when(escape_type.between("0", "7"), F.conv(F.substr(piece, F.lit(2)), 8, 16))
        .when(escape_type.isin("x", "u", "U"), F.substr(piece, F.lit(3)))
        .when(
            piece.startswith("\\N"),
            F.hex(_lookup_code_point(F.substr(piece, F.lit(4), F.length(piece) - 4))),
        )
    )
    # The decoder strips a leading byte order mark, so prepend one to preserve U+FEFF in the data.
    decoded = F.decode(
        F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(hex_code, 8, "0"))), "UTF-32"
    )
    unescaped = F.coalesce(_literal_map(SHORT_ESCAPES)[escape_type], decoded, piece)
    return F.when(piece.startswith("\\"), unescaped).otherwise(piece)


def _unquote(literal: Column) -> Column:
    body = F.substr(literal, F.lit(2), F.length(literal) - 2)
    tokens = F.regexp_extract_all(body, F.lit(rf"[^\\]++|{_ESCAPE}"), 0)
    unescaped = F.array_join(F.transform(tokens, _unescape), "")
    return F.when(literal.contains("\\"), unescaped).when(literal != "None", body)


def parse_dict_text(text: Column, schema: StructType) -> Column:
    """Parse a dict literal whose keys match ``schema`` in order. Return null for other input."""
    entry_patterns = (
        rf"\s*+['\"]{re.escape(field.name)}['\"]\s*+:"
        rf"\s*+(None|{_STRING if _is_string_field(field) else _INTEGER})\s*+"
        for field in schema
    )
    pattern = rf"\A\s*+\{{{','.join(entry_patterns)}\}}\s*+\z"
    values = []
    for group, field in enumerate(schema, start=1):
        literal = F.regexp_extract(text, pattern, group)
        # Bind the literal to a lambda variable via a one-element array to extract it only once.
        unquoted = F.transform(F.array(literal), _unquote)[0]
        value = (
            unquoted if _is_string_field(field) else literal.try_cast(field.dataType)
        )
        values.append(value.alias(field.name))
    return F.when(
        text.rlike(pattern) & _has_valid_unicode_names(text), F.struct(*values)
    )
