"""Detect the license of every file across repositories, using only DataFrame functions.

Notices and license files are matched to templates by cosine similarity of sparse TF-IDF vectors.
A file that declares no license inherits it from the nearest ancestor directory with a license
file. IDF is computed from the templates, which emphasizes the terms that distinguish licenses and
keeps a file's result independent of the other repositories in the scan.
"""

import tomllib
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.tasks import select_id_and_text, materialize_and_clean_shuffle
from comptoir.operators.columns import with_column_barrier
from comptoir.operators.skew import skew_join
from comptoir.sources.tables import from_rows

# The SPDX value for an unrecognized license file, and an ID for a bare "all rights reserved".
UNKNOWN_LICENSE = "NOASSERTION"
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w.-]*|\.(txt|md|rst|lesser))?$"
)
# A notice consists of lines with these keywords, with gaps of up to NOTICE_GAP other lines.
LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights\W+reserved|permission|redistribut|warrant|public\W+domain"
NOTICE_GAP = 3

# Lines with no letters or digits separate paragraphs, including inside comments.
_BLANK_LINES = r"\n(?:[^\p{L}\p{N}\n]*+\n)++"
_COMMENT = (
    r"(?msd)^[ \t﻿]*+(?:(?:/\*|<!--|\(\*|\{-|\x22{3}|'{3})"
    r".*?(?:\*/|-->|\*\)|-\}|\x22{3}|'{3}|\z)"
    r"|(#|//|--|[;%!*'])[^\n]*+(?:\n[ \t]*+\1[^\n]*+)*+)"
)
_COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\n]*copyright\s*(\(c\)|©|\d{4}).*?(?=all rights|licen[cs]|\. |$)"
)
_TERM = r"\p{L}+|\d+(?:\.\d+)?"


def _load_toml_resource(name: str) -> dict:
    return tomllib.loads(resources.files(__package__).joinpath(name).read_text("utf-8"))


def default_templates(spark: SparkSession) -> DataFrame:
    """Return the notices and full texts of common licenses as ``(license, text)``, by SPDX ID."""
    notices = _load_toml_resource("license_templates.toml")
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    rows += _load_toml_resource("license_texts.toml").items()
    rows += [(name, f"SPDX-License-Identifier: {name}") for name in dict(rows)]
    return from_rows(spark, rows, "license string, text string")


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the log-scaled frequency ``tf`` per text and ``term``, ignoring copyright holders."""
    normalized = F.replace(
        F.lower(F.regexp_replace("text", _COPYRIGHT_LINE, "")),
        F.lit("licenc"),
        F.lit("licens"),
    )
    terms = texts.select(
        *keys,
        F.explode(F.regexp_extract_all(normalized, F.lit(_TERM), 0)).alias("term"),
    )
    return terms.groupBy(*keys, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def _match_templates(notices: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the best template's ``license`` and cosine ``score`` for each distinct ``notice``."""
    templates = templates.select("license", "text").dropna().distinct()
    templates = materialize_and_clean_shuffle(
        templates.withColumn("template", F.xxhash64("license", "text"))
    )
    n_templates = templates.count()
    terms = _term_frequencies(templates, "template", "license")
    idf = (1 + F.log((1 + n_templates) / (1 + F.count("*")))).alias("idf")
    vocabulary = materialize_and_clean_shuffle(terms.groupBy("term").agg(idf))
    template_terms = terms.join(vocabulary, "term").withColumn(
        "weight", F.col("tf") * F.col("idf")
    )
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2)).alias("length")
    index = template_terms.join(
        template_terms.groupBy("template").agg(l2_norm), "template"
    )
    index = materialize_and_clean_shuffle(
        index.selectExpr("term", "template", "license", "weight / length AS unit")
    )

    # Out-of-vocabulary terms get the IDF of a term that appears in exactly one template.
    notice_terms = skew_join(
        materialize_and_clean_shuffle(_term_frequencies(notices, "notice")),
        vocabulary,
        "term",
        spread_by="notice",
    )
    default_idf = 1 + F.log(F.lit((1 + max(n_templates, 1)) / 2))
    notice_terms = notice_terms.select(
        "notice", "term", (F.col("tf") * F.coalesce("idf", default_idf)).alias("weight")
    )
    products = skew_join(notice_terms, index, "term", spread_by="notice", how="inner")
    dot_product = F.sum(F.col("weight") * F.col("unit")).alias("product")
    products = products.groupBy("notice", "template", "license").agg(dot_product)
    nearest = F.max(F.struct(F.round("product", 9).alias("product"), "license")).alias(
        "nearest"
    )
    best_matches = (
        products.groupBy("notice")
        .agg(nearest)
        .join(notice_terms.groupBy("notice").agg(l2_norm), "notice")
    )
    return best_matches.selectExpr(
        "notice", "nearest.license", "round(nearest.product / length, 6) AS score"
    )


def _extract_license_paragraphs(text: Column) -> Column:
    """Extract paragraphs with a license keyword, both singly and merged with adjacent matches."""
    paragraphs = F.transform(
        F.split(text, _BLANK_LINES),
        lambda part: F.when(part.rlike(LICENSE_KEYWORD_PATTERN), part),
    )
    merged = F.split(F.array_join(paragraphs, "\n", ""), r"\n{2,}")
    candidates = F.concat(F.array_compact(paragraphs), merged)
    return F.array_remove(
        F.transform(candidates, lambda part: F.btrim(part, F.lit("\n"))), ""
    )


def _with_notices(files: DataFrame) -> DataFrame:
    """Replace ``text`` with ``notices``, an array of excerpts that may declare a license.

    Candidates are lines with a license keyword, blocks of such lines, their enclosing paragraphs
    and comments, and the full text of a license file.
    """
    text = F.col("text")
    files = with_column_barrier(
        files, "cued", F.when(text.rlike(LICENSE_KEYWORD_PATTERN), text).otherwise("")
    )
    files = with_column_barrier(files, "lines", F.split("cued", "\n"))
    comments = F.regexp_extract_all("cued", F.lit(_COMMENT), 0)
    files = with_column_barrier(
        files,
        "comments",
        F.filter(comments, lambda part: part.rlike(LICENSE_KEYWORD_PATTERN)),
    )
    line_numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    files = with_column_barrier(
        files,
        "cues",
        F.filter(
            line_numbers, lambda n: F.col("lines")[n].rlike(LICENSE_KEYWORD_PATTERN)
        ),
    )

    def find_boundaries(direction: int) -> Column:
        def is_boundary(line_number: Column, index: Column) -> Column:
            return ~(
                F.abs(F.get("cues", index + direction) - line_number) <= NOTICE_GAP + 1
            ).eqNullSafe(True)

        return F.filter("cues", is_boundary)

    def join_lines(first: Column, last: Column) -> Column:
        return F.array_join(F.slice("lines", first + 1, last - first + 1), "\n")

    notices = F.concat(
        F.transform("cues", lambda n: F.col("lines")[n]),
        F.zip_with(find_boundaries(-1), find_boundaries(1), join_lines),
        "comments",
        F.flatten(
            F.transform(
                F.array_append("comments", F.col("cued")), _extract_license_paragraphs
            )
        ),
        F.when(F.col("is_license_file"), F.array("text")).otherwise(F.array()),
    )
    files = files.withColumn("notices", F.array_distinct(notices))
    return files.drop("text", "cued", "lines", "comments", "cues")


def _detect_declared_licenses(
    files: DataFrame, templates: DataFrame, min_score: float
) -> DataFrame:
    """Return the license and score, as struct ``own``, for each ``file`` that declares one."""
    notices = files.select("file", F.explode("notices").alias("text"))
    notices = notices.withColumn("notice", F.unhex(F.sha2("text", 256)))
    scored = _match_templates(notices.select("notice", "text").distinct(), templates)
    scored = materialize_and_clean_shuffle(scored.where(F.col("score") >= min_score))
    notices = notices.select("file", "notice", F.length("text").alias("size"))
    matched_notices = skew_join(
        notices, scored, "notice", spread_by="file", how="inner"
    )
    # Prefer a license to the "all rights reserved" that often precedes it, and favor long matches.
    weighted_score = F.col("size") * F.col("score") ** 8
    license_info = F.struct("license", "score").alias("own")
    best_match = F.max(
        F.struct(F.col("license") != ALL_RIGHTS_RESERVED, weighted_score, license_info)
    )
    return matched_notices.groupBy("file").agg(best_match["own"].alias("own"))


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the ``nearest`` license file for each ``directory`` with one in or above it."""
    license_name = F.coalesce("own.license", F.lit(UNKNOWN_LICENSE)).alias("license")
    license_info = F.struct(F.col("own.score").alias("score"), license_name, "path")
    dir_licenses = files.where("is_license_file").groupBy(
        F.col("directory").alias("ancestor")
    )
    dir_licenses = materialize_and_clean_shuffle(
        dir_licenses.agg(F.max(license_info).alias("finding"))
    )

    directories = files.select("directory").dropna().distinct()
    depths = F.sequence(F.lit(1), F.size("directory"))
    ancestors = F.transform(depths, lambda depth: F.slice("directory", 1, depth))
    dir_ancestors = directories.withColumn("ancestor", F.explode(ancestors))
    matches = skew_join(
        dir_ancestors, dir_licenses, "ancestor", spread_by="directory", how="inner"
    )
    return matches.groupBy("directory").agg(
        F.max_by("finding", F.size("ancestor")).alias("nearest")
    )


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, *, min_score: float = 0.7
) -> DataFrame:
    """Detect the license of each file, given ``doc_id``, ``repo``, ``path`` and ``text`` columns.

    The output has the first three columns plus ``license``, its cosine ``score``, its ``origin``
    (``header``, ``license_file`` or ``inherited``) and the ``license_path`` that declares it. These
    four are null if no license applies. The entire text is searched for notices. A license file
    that scores below ``min_score`` on every template is ``UNKNOWN_LICENSE`` and still overrides
    those in ancestor directories. If a directory has several license files, the best match is used,
    with ties broken by the name that sorts last.

    A null text declares no license. Files with a null path are excluded from inheritance in both
    directions. Rows with a null ``repo`` are treated as one repository. All rows are scanned,
    including duplicates and those with a null ID. Other columns are dropped, and empty input
    produces an empty result.
    """
    templates = (
        default_templates(files.sparkSession) if templates is None else templates
    )
    df = select_id_and_text(
        files, *(F.col(name).cast("string") for name in ("repo", "path"))
    )
    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    df = with_column_barrier(df, "steps", path_parts)
    dir_parts = F.slice("steps", 1, F.greatest(F.size("steps") - 1, F.lit(0)))
    file_name = F.try_element_at("steps", F.lit(-1))
    df = df.withColumns(
        {
            "directory": F.concat(F.array(F.to_json(F.array("repo"))), dir_parts),
            "is_license_file": file_name.rlike(LICENSE_FILE_PATTERN).eqNullSafe(True),
        }
    )
    # Files with the same notices share a join key, so no unique row ID is needed.
    df = _with_notices(df.drop("steps"))
    df = materialize_and_clean_shuffle(
        df.withColumn("file", F.unhex(F.sha2(F.to_json("notices"), 256)))
    )
    declared_df = materialize_and_clean_shuffle(
        _detect_declared_licenses(
            df.select("file", "notices").distinct(), templates, min_score
        )
    )
    df = materialize_and_clean_shuffle(
        skew_join(df.drop("notices"), declared_df, "file", spread_by="path")
    )
    df = skew_join(
        df,
        materialize_and_clean_shuffle(_resolve_inherited_licenses(df)),
        "directory",
        spread_by="path",
    )

    def build_result(
        license_name: Column | str, score: str, origin: str, path: str
    ) -> Column:
        names = F.lit("license"), F.lit("score"), F.lit("origin"), F.lit("license_path")
        values = license_name, score, F.lit(origin), path
        return F.named_struct(*(part for pair in zip(names, values) for part in pair))

    declared_license = F.coalesce("own.license", F.lit(UNKNOWN_LICENSE))
    inherited = build_result(
        "nearest.license", "nearest.score", "inherited", "nearest.path"
    )
    license_info = (
        F.when(
            F.col("is_license_file"),
            build_result(declared_license, "own.score", "license_file", "path"),
        )
        .when(
            F.col("own").isNotNull(),
            build_result(declared_license, "own.score", "header", "path"),
        )
        .when(F.col("nearest").isNotNull(), inherited)
    )
    return df.withColumn("found", license_info).select(
        "doc_id", "repo", "path", "found.*"
    )
