"""Pipeline from raw documents to token IDs: filter, deduplicate, decontaminate, encode.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve their input columns. Documents with a null ID cannot be tracked across stages and
are dropped by the first. Rows sharing an ID are kept or dropped together, extra columns pass
through until encoding, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm.bpe import encode_documents
from comptoir.llm.decontamination import find_contamination
from comptoir.llm.lines import remove_similar_lines
from comptoir.llm.near_duplicates import cluster_near_duplicates
from comptoir.llm.quality import evaluate_quality
from comptoir.llm.queries import BYTE_BPE
from comptoir.llm.tables import read_benchmark, read_table, get_data_version
from comptoir.llm.tasks import materialize_compacted
from comptoir.llm.tokenizing import resolve_tokenizer_path
from comptoir.llm.words import WORD
from comptoir.operators.columns import with_column_barrier
from comptoir.operators.presence import split_by_bitmap_filter
from comptoir.sources import files
from comptoir.sources.scratch import new_folder, scope
from comptoir.sources.workers import lean_jobs


def _drop_rejected(docs: DataFrame, rejected_docs: DataFrame) -> DataFrame:
    """Drop documents with a rejected or null ID. Only candidate matches are shuffled."""
    rejected_ids = materialize_compacted(rejected_docs.select("doc_id"))
    candidate_docs, unmatched_docs = split_by_bitmap_filter(
        docs.where("doc_id IS NOT NULL"), rejected_ids, ["doc_id"]
    )
    return unmatched_docs.unionByName(
        candidate_docs.join(rejected_ids, "doc_id", "left_anti")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers within their group."""
    return _drop_rejected(docs, evaluate_quality(docs).where("NOT kept"))


def drop_similar_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, then drop documents with no words left."""
    cleaned_docs = remove_similar_lines(docs, report=False)
    # Without the barrier, the filter would recompute every text.
    cleaned_docs = with_column_barrier(cleaned_docs, "text", F.col("text")).where(
        F.col("text").rlike(WORD)
    )
    return cleaned_docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster. Texts with no words are kept."""
    return _drop_rejected(
        docs, cluster_near_duplicates(docs).where("doc_id != class_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Texts with no words are kept."""
    contamination_df = find_contamination(docs, read_benchmark(spark, sf_dir))
    return _drop_rejected(docs, contamination_df.where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and the SHA-256 of their decoded text."""
    return encode_documents(docs, resolve_tokenizer_path(BYTE_BPE), decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", drop_similar_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output for the next to read.

    If ``target`` is set, outputs persist in a subdirectory named after the input data version.
    An interrupted run then resumes after its last completed stage, and changed input triggers a
    full rerun. Use a new target after changing the stages or the tokenizer.
    """
    if target:
        output_dir = (
            f"{target}/{get_data_version(spark, sf_dir, 'documents', 'benchmark')}"
        )
    else:
        output_dir = new_folder(spark, "pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = f"{output_dir}/{name}"
        staging_path = f"{output_dir}/_drafts/{uuid.uuid4().hex}"
        if not files.exists(spark, output_path):
            with scope():
                output_df = stage(spark, docs, sf_dir)
                with lean_jobs(spark):
                    output_df.write.parquet(staging_path)
            files.move(spark, staging_path, output_path)
        docs = spark.read.parquet(output_path)
    return docs
