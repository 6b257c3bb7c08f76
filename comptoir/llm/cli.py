"""Command-line interface: ``python -m comptoir.llm COMMAND INPUT OUTPUT``.

Each command applies one operator to a Parquet table and writes the full result to a new directory.
The exit code is 0 on success and 1 on failure.
"""

import argparse
import logging
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from comptoir.llm import bpe, licenses, quality, urls
from comptoir.llm.chat_layouts import with_turns
from comptoir.llm.chat_template import apply_chat_template
from comptoir.llm.decontamination import find_contamination
from comptoir.llm.lines import remove_similar_lines
from comptoir.llm.minhash import MinHash
from comptoir.llm.near_duplicates import cluster_near_duplicates
from comptoir.llm.substrings import remove_repeated_passages
from comptoir.llm.token_files import write_token_files
from comptoir.session import build_session
from comptoir.sources import files, scratch
from comptoir.sources.workers import lean_jobs

log = logging.getLogger("comptoir")

OPTIONS = {
    "--window": {
        "type": int,
        "default": 20,
        "help": "words of the shortest repeat (default: 20)",
    },
    "--ngram": {"type": int, "default": 5, "help": "words per shingle (default: 5)"},
    "--threshold": {
        "type": float,
        "default": 0.8,
        "help": "least Jaccard index (default: 0.8)",
    },
    "--min-words": {
        "type": int,
        "default": 50,
        "help": "shorter texts fail (default: 50)",
    },
    "--benchmark": {
        "required": True,
        "help": "table of item_id, text and perhaps answer",
    },
    "--rules": {
        "required": True,
        "help": "CSV file of host, path and verdict, without a header",
    },
    "--labels": {"required": True, "help": "table of url and the boolean blocked"},
    "--templates": {
        "help": "table of license and text (default: usual notices and full texts)"
    },
    "--tokenizer": {"required": True, "help": "a JSON file of the tokenizers library"},
    "--end-id": {
        "type": int,
        "required": True,
        "help": "the id that follows each document",
    },
}


def _write(df: DataFrame, args: Namespace) -> None:
    with lean_jobs(df.sparkSession):
        df.write.parquet(args.output)


def remove_passages(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    _write(remove_repeated_passages(spark.read.parquet(args.input), args.window), args)


def remove_lines(spark: SparkSession, args: Namespace) -> None:
    """Remove lines that are near-duplicates of an earlier line."""
    _write(remove_similar_lines(spark.read.parquet(args.input), args.threshold), args)


def group_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Assign each document to a near-duplicate cluster."""
    docs = spark.read.parquet(args.input)
    _write(cluster_near_duplicates(docs, args.ngram, MinHash(args.threshold)), args)


def judge_quality(spark: SparkSession, args: Namespace) -> None:
    """Flag documents that are too short, repetitive, or outliers for their lang and source."""
    _write(
        quality.evaluate_quality(
            spark.read.parquet(args.input), min_words=args.min_words
        ),
        args,
    )


def find_leaks(spark: SparkSession, args: Namespace) -> None:
    """Detect contamination by reporting the benchmark items found in each document."""
    _write(
        find_contamination(*map(spark.read.parquet, (args.input, args.benchmark))), args
    )


def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each (page_id, url) by rule list, falling back to rules mined from labels."""
    rule_list = spark.read.csv(args.rules, urls.RULE_LIST_SCHEMA, mode="FAILFAST")
    mined_rules = urls.mine_blocking_rules(spark.read.parquet(args.labels))
    _write(
        urls.classify_urls(spark.read.parquet(args.input), rule_list, mined_rules), args
    )


def scan_licenses(spark: SparkSession, args: Namespace) -> None:
    """Detect the declared or inherited license of each file (a document with a repo and path)."""
    templates = spark.read.parquet(args.templates) if args.templates else None
    _write(licenses.scan_licenses(spark.read.parquet(args.input), templates), args)


def format_chats(spark: SparkSession, args: Namespace) -> None:
    """Convert JSON Lines chats in any supported layout to training text with loss spans."""
    _write(
        apply_chat_template(with_turns(spark.read.text(args.input).toDF("record"))),
        args,
    )


def encode(spark: SparkSession, args: Namespace) -> None:
    """Encode each document as byte-level BPE token IDs."""
    _write(bpe.encode_documents(spark.read.parquet(args.input), args.tokenizer), args)


def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode the output of the encode command back into documents."""
    _write(bpe.decode_documents(spark.read.parquet(args.input), args.tokenizer), args)


def write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents into compact binary files for a training loop."""
    docs = spark.read.parquet(args.input)
    token_count = write_token_files(
        docs, args.tokenizer, args.output, end_id=args.end_id
    )
    log.info("wrote %d ids", token_count)


COMMANDS = {
    remove_passages: ("--window",),
    remove_lines: ("--threshold",),
    group_duplicates: ("--ngram", "--threshold"),
    judge_quality: ("--min-words",),
    find_leaks: ("--benchmark",),
    filter_urls: ("--rules", "--labels"),
    scan_licenses: ("--templates",),
    format_chats: (),
    encode: ("--tokenizer",),
    decode: ("--tokenizer",),
    write_tokens: ("--tokenizer", "--end-id"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    description = "Prepare text corpora. Documents are rows with a doc_id and a text."
    parser = argparse.ArgumentParser("comptoir.llm", description=description)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("input", help="a file or a folder of files")
        subparser.add_argument("output", help="a folder that does not exist yet")
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session()
        # Fail fast: the write would only detect an existing output path after all processing.
        if files.exists(spark, args.output):
            raise FileExistsError(args.output)
        with scratch.scope():
            args.command(spark, args)
    except Exception:
        log.exception("%s failed", args.command.__name__)
        return 1
    return 0
