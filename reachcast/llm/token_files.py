"""Token ids of a corpus as Parquet files.

Rows lie in doc_id order: each file holds one range of ids, sorted. The ids of a
document are a list column, dictionary-encoded; the numbers beside it are
delta-encoded. Row groups and pages are kept small and carry page indexes, so a
reader that wants a few documents, or only the lengths, reads little else.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reachcast.llm.text import text_column
from reachcast.llm.token_cache import piece_encoder

WRITER = {
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.enable.dictionary#place": "false",
}


def write_tokens(df: DataFrame, tokenizer_json: str, end_id: int, path: str) -> None:
    """Encode the whole text of each row of (doc_id, text) and write (doc_id, place, n_tokens, ids).

    Every document ends with `end_id`; a null text has only that. `place` rises
    with doc_id, null first; repeated doc_ids keep a row each. `path` must be new.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(shared.value)
        found = [encoder.encode(text.as_py()) + end for text in texts]
        offsets = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(found), "<i4")))

    ordered = df.select("doc_id", text_column(df).alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    tokens = ordered.select("doc_id", F.monotonically_increasing_id().alias("place"), encoded("text").alias("ids"))
    (tokens.select("doc_id", "place", F.size("ids").cast("bigint").alias("n_tokens"), "ids")
     .write.options(**WRITER).parquet(path))


def read_starts(spark: SparkSession, path: str) -> DataFrame:
    """(place, start): how many ids come before each document; reads no token."""
    lengths = spark.read.parquet(path).select("place", "n_tokens").withColumn("part", F.shiftright("place", 33))
    parts = lengths.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    # One row per file.
    before = parts.select("part", F.coalesce(F.sum("ids").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    earlier = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    own = F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))
    return lengths.withColumn("own", own).join(before, "part").select("place", (F.col("before") + F.col("own")).alias("start"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """The CRC-32 of each list of ids as little-endian 32-bit integers."""
    data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
    ends = (ids.offsets.to_numpy() * 4).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
