"""Small synthetic corpora and plain Python reference implementations for operator tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.words import WORD
from comptoir.sources.tables import from_rows

Document = tuple[int | None, str | None]

# Column names that the operators use themselves.
CLASHING_COLUMNS = (
    "block digest kept known lines row point groups terms suspects class_id token_ids distance "
    "overlap notices file own directory found host rule _word _bits _salt _key"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD, text or "")


def generate_words(
    rng: random.Random, num_words: int, vocab_size: int = 20_000
) -> list[str]:
    """Generate synthetic words whose frequencies follow Zipf's law."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(num_words))
    return [
        str(rank * 37).translate(str.maketrans("0123456789", "aeioustnré"))
        for rank in ranks
    ]


def replace_random_words(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` random positions replaced by unique words."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = f"x{rng.getrandbits(40):x}"
    return edited_words


def edge_case_documents(first_id: int) -> list[Document]:
    """Return null, empty, blank, very long, duplicate, null-ID and special-character documents."""
    rng = random.Random(99)
    duplicate_text = " ".join(generate_words(rng, 60))
    long_text = " ".join(generate_words(rng, 200_000))
    texts = [
        None,
        "",
        " \t\r\n\n",
        "one",
        "a\u00a0b\u2003c\x00d \x0b🙂 e\u0301 日本語",
        "z" * 5000,
        long_text,
    ]
    docs = list(enumerate(texts, first_id + 1))
    return [
        (first_id, duplicate_text),
        (first_id, duplicate_text),
        (None, duplicate_text),
        (None, None),
        *docs,
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_clashing_columns(
        from_rows(spark, rows, "doc_id long, text string").repartition(3)
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def deduplicate_by_id(rows: Iterable[Document]) -> list[Document]:
    """Return one document per non-null ID, sorted by ID."""
    return sorted({doc_id: text for doc_id, text in rows if doc_id is not None}.items())
