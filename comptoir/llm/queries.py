"""Jobs that run the corpus operators on a directory of tables.

Jobs that rewrite or encode texts report counts and digests, which are small enough to store and
compare between runs. Call the operators directly to get the texts, token ids and files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comptoir.llm import urls
from comptoir.llm.bpe import encode_documents
from comptoir.llm.decontamination import find_contamination
from comptoir.llm.lines import remove_similar_lines
from comptoir.llm.near_duplicates import cluster_near_duplicates
from comptoir.llm.quality import evaluate_quality
from comptoir.llm.substrings import remove_repeated_passages
from comptoir.llm.tables import read_benchmark, read_table
from comptoir.llm.token_files import read_token_files, write_token_files
from comptoir.llm.tokenizing import resolve_tokenizer_path
from comptoir.llm.words import SPACES
from comptoir.sources.scratch import new_folder
from comptoir.sources.tables import from_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

# Each rule is (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(F.regexp_replace("text", SPACES, " "))
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    ids_csv = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encode_documents(
        docs, resolve_tokenizer_path(BYTE_BPE, tokenizer_dir), decode=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "reused_bytes",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the documents as token files, and read back each one's offset, length and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        docs, resolve_tokenizer_path(WORD_BPE, tokenizer_dir), output_dir, end_id=end_id
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) DIV 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, and which ones."""
    docs = read_table(spark, data_dir, "documents")
    return find_contamination(docs, read_benchmark(spark, data_dir))


def url_filter(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[tuple[str, str, str]] = URL_RULES,
) -> DataFrame:
    """Allow or block each page by the rule list, falling back to rules mined from labelled pages.

    A page's labels come from the rule list, if a rule matches, and from the quality and toxicity
    labels of the document with the same id.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rule_list = from_rows(spark, rules, urls.RULE_LIST_SCHEMA)
    rule_labels = urls.match_rule_list(pages, rule_list).selectExpr(
        "url", "verdict = 'block' AS blocked"
    )
    doc_labels = pages.join(
        read_table(spark, data_dir, "labels"), F.col("page_id") == F.col("doc_id")
    )
    labelled_urls = rule_labels.union(
        doc_labels.selectExpr("url", "quality = 0 OR toxic = 1")
    )
    return urls.classify_urls(pages, rule_list, urls.mine_blocking_rules(labelled_urls))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicate lines removed, and their line numbers."""
    return remove_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
