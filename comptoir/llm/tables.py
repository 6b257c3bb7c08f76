"""Input tables for corpus jobs, each a file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark table with schema merging, since its ``answer`` column is optional."""
    return spark.read.option("mergeSchema", True).parquet(
        f"{data_dir}/benchmark.parquet"
    )


def get_data_version(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a fingerprint that changes when any file in the tables does, using only metadata."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{data_dir}/{name}.parquet" for name in names])
    digest = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"
