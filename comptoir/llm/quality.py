"""Quality filtering of documents whose statistics are outliers for their language and source."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm import mcd
from comptoir.llm.arrays import Ragged, concat_ranges
from comptoir.llm.tasks import (
    Columns,
    select_id_and_text,
    map_batches,
    materialize_and_clean_shuffle,
)
from comptoir.llm.words import Words, between, exact_ids, ngram_ids, not_space
from comptoir.operators.skew import skew_join

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_non_letters",
)


class Feature(NamedTuple):
    """A feature's SQL expression and its scale: the size of ordinary variation in any group."""

    sql: str
    unit: float


# Square roots stabilise the variance of small ratios. Length alone is not a defect and is excluded.
FEATURES = (
    Feature("ln(word_chars / n_words)", 0.05),
    Feature("sqrt(n_symbols / word_chars)", 0.04),
    Feature("sqrt(n_capitals / word_chars)", 0.05),
    Feature("sqrt(n_non_letters / word_chars)", 0.05),
    Feature("n_dup_lines / n_lines", 0.15),
    Feature("n_repeat_words / n_words", 0.12),
    Feature("ln(n_distinct_words + 1) / ln(n_words + 1)", 0.02),
)


def _find_repeats(items: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct count and a mask of the values duplicated within their row."""
    keys = items.owners << 32 | items.values
    unique_keys, inverse, counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    return np.bincount(unique_keys >> 32, minlength=len(items)), counts[inverse] > 1


def _compute_text_counts(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    texts = words.texts
    word_ids = words.ids()
    lines = words.lines()
    data = texts.values
    in_word = not_space(texts.values)

    line_ids = Ragged(exact_ids(lines), np.searchsorted(lines.offsets, texts.offsets))
    line_ids = line_ids.where(np.diff(np.searchsorted(words.starts, lines.offsets)) > 0)
    ngrams = ngram_ids(word_ids, REPEAT_WINDOW)
    is_repeated = np.zeros(len(word_ids.values), bool)
    starts = concat_ranges(word_ids.offsets[:-1], ngrams.lengths)[
        _find_repeats(ngrams)[1]
    ]
    is_repeated[starts[:, None] + np.arange(REPEAT_WINDOW)] = True

    counts = {
        "n_words": word_ids.lengths,
        "word_chars": texts.lengths - texts.count(~in_word | (data & 0xC0 == 0x80)),
        "n_symbols": texts.count(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS])
        ),
        "n_dup_lines": line_ids.lengths - _find_repeats(line_ids)[0],
        "n_repeat_words": word_ids.count(is_repeated),
        "n_lines": line_ids.lengths,
        "n_distinct_words": _find_repeats(word_ids)[0],
        "n_capitals": texts.count(between(data, "A", "Z")),
        "n_non_letters": texts.count(
            in_word & (data < 0x80) & ~between(data | 32, "a", "z")
        ),
    }
    return (
        batch["doc_id"],
        batch["lang"],
        batch["source"],
        *(counts[name] for name in COUNT_COLUMNS),
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source`` and ``COUNT_COLUMNS``.

    ``word_chars`` counts the code points in words, and ``n_symbols`` those in ``SYMBOLS``. Blank
    lines are ignored, and ``n_dup_lines`` counts lines that duplicate an earlier one.
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    Only ASCII capitals and non-letters are counted.
    """
    texts = select_id_and_text(
        docs, *(F.col(name).cast("string") for name in ("lang", "source"))
    )
    counts_schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    return map_batches(
        texts,
        _compute_text_counts,
        f"doc_id long, lang string, source string, {counts_schema}",
    )


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.6,
    significance: float = 1e-4,
    min_group_documents: int = 50,
) -> DataFrame:
    """Apply two base rules, then run per-group outlier detection on the documents that pass.

    Returns ``doc_id``, the counts from :func:`text_statistics`, ``base_failed`` (empty, too short
    or too repetitive), the Mahalanobis ``distance`` of the document's ``FEATURES``, and ``kept``.
    A minimum covariance determinant model is fitted per language and source on all documents that
    pass the base rules. A document is rejected if its distance is above the threshold that normally
    distributed data exceed with probability ``significance``.

    A source with fewer than ``min_group_documents`` falls back to the model of its language, then
    to that of the corpus. If there is no model, the distance is null and only the base rules apply.
    A null language or source forms its own group, and a null text has no words. Every row is
    evaluated and counts towards the estimates, including duplicates and rows with a null id. Other
    columns are dropped, and empty input gives an empty result.
    """
    levels = [("lang", "source"), ("lang",), ()]
    group_keys = (F.xxhash64(F.to_json(F.array(F.lit(""), *level))) for level in levels)
    too_short = F.col("n_words") < max(min_words, 1)
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    feature_vector = F.array(
        *(F.expr(feature.sql) / feature.unit for feature in FEATURES)
    )
    doc_stats = materialize_and_clean_shuffle(
        text_statistics(docs).select(
            "doc_id",
            *COUNT_COLUMNS,
            (too_short | too_repetitive).alias("base_failed"),
            F.when(~(too_short | too_repetitive), feature_vector).alias("point"),
            F.array(*group_keys).alias("groups"),
        )
    )
    points = doc_stats.where("NOT base_failed").select(
        F.explode("groups").alias("group"), "point"
    )
    models = mcd.fit(points, len(FEATURES), support, min_group_documents)

    own_group = F.col("groups")[0].alias("own_group")
    candidates = doc_stats.select("groups").distinct()
    candidates = candidates.select(
        own_group, F.posexplode("groups").alias("level", "group")
    )
    most_specific_model = F.min_by(F.struct("center", "whitener"), "level").alias(
        "model"
    )
    candidates = skew_join(
        candidates, models, "group", spread_by="own_group", how="inner"
    )
    selected_models = materialize_and_clean_shuffle(
        candidates.groupBy("own_group")
        .agg(most_specific_model)
        .select("own_group", "model.*")
    )

    scored = skew_join(
        doc_stats.select("*", own_group),
        selected_models,
        "own_group",
        spread_by="doc_id",
    )
    distance = F.sqrt(mcd.squared_mahalanobis(len(FEATURES))).alias("distance")
    max_distance = mcd.chi_square_quantile(1 - significance, len(FEATURES)) ** 0.5
    passes_checks = ~F.col("base_failed") & F.coalesce(
        F.col("distance") <= max_distance, F.lit(True)
    )
    return scored.select("doc_id", *COUNT_COLUMNS, "base_failed", distance).withColumn(
        "kept", passes_checks
    )
