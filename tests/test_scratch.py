import pytest
from py4j.protocol import Py4JJavaError

from comptoir.sources.scratch import write_table


def test_corruption_is_detected_without_crc_files(spark, tmp_path):
    source_df = spark.range(10_000, numPartitions=1).selectExpr("xxhash64(id) AS value")
    written_df = write_table(source_df, f"{tmp_path}/rows")
    assert written_df.collect() == source_df.collect() and not list(
        tmp_path.rglob("*.crc")
    )

    # Flip one bit to simulate file corruption.
    (parquet_file,) = tmp_path.rglob("*.parquet")
    content = bytearray(parquet_file.read_bytes())
    content[len(content) // 2] ^= 1
    parquet_file.write_bytes(content)
    with pytest.raises(Py4JJavaError, match="checksum"):
        written_df.select("*").collect()
