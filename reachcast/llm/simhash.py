"""Near-duplicate groups of documents by SimHash fingerprints.

A fingerprint holds, bit by bit, what most shingle hashes of a text say, so near
copies differ in few bits. Fingerprints within `MAX_BITS` bits are linked, and
documents that a chain of links joins form a group.

With at most three differing bits, at least one of four 16-bit blocks is equal.
Distinct fingerprints are therefore dealt out by each of their blocks, and each
task searches its share with the Gray-order index. A block value that very many
fingerprints share is cut into chunks, and every pair of chunks is a task of its
own, so no link is lost and no task grows with the group.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.llm.components import connected_components
from reachcast.llm.gray_index import joined_groups
from reachcast.llm.text import free_name
from reachcast.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
BLOCKS = 4
BLOCK_BITS = 16
CHUNK_ROWS = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 for a text without words.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Fewer
    words than a shingle has make one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - size] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1:].tolist())], np.uint64)
    # Counted in blocks: a very long text needs no more memory than a short one.
    ones = sum(np.unpackbits(hashes[k:k + 4096].byteswap().view(np.uint8).reshape(-1, 8), axis=1)
               .sum(axis=0, dtype=np.int64) for k in range(0, len(hashes), 4096))
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    @F.arrow_udf("bigint")
    def of(texts: pa.Array) -> pa.Array:
        codes = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(codes.view(np.int64))
    return of


def _links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) that join all fingerprints within `max_bits` bits of each other, if only by chains."""
    blocks = codes.select("code", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))).alias("block"))
    value = F.expr(f"cast(shiftrightunsigned(code, {64 - BLOCK_BITS} - block * {BLOCK_BITS}) & {(1 << BLOCK_BITS) - 1} as int)")
    blocks = blocks.withColumn("value", value)
    # At most BLOCKS * 2^BLOCK_BITS rows, whatever the number of fingerprints.
    chunks = (blocks.groupBy("block", "value").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
              .select("block", "value", F.ceil(F.col("rows") / CHUNK_ROWS).cast("int").alias("chunks")))
    own = F.pmod(F.xxhash64("code"), F.col("chunks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = (blocks.join(F.broadcast(chunks), ["block", "value"])
             .select("code", "block", "value", F.explode(pairs).alias("pair"))
             .select("code", "block", F.xxhash64("block", "value", "pair").alias("task")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        code = table["code"].to_numpy().view(np.uint64)
        turn = (table["block"].to_numpy() * BLOCK_BITS).astype(np.uint64)
        turned = (code << turn) | np.where(turn > 0, code >> (np.uint64(64) - np.maximum(turn, np.uint64(1))), np.uint64(0))
        _, group = np.unique(table["task"].to_numpy(), return_inverse=True)
        reached = joined_groups(turned, group, BLOCK_BITS, max_bits)
        linked = np.flatnonzero(reached != np.arange(len(code)))
        yield pa.RecordBatch.from_pydict({"a": code[linked].view(np.int64), "b": code[reached[linked]].view(np.int64)})

    return dealt.repartition("task").mapInArrow(search, "a bigint, b bigint")


def with_fingerprints(df: DataFrame, shingle_words: int = SHINGLE_WORDS, name: str = "code") -> DataFrame:
    """`df` with `name`, the fingerprint of its text as a signed 64-bit integer."""
    return df.withColumn(name, _fingerprints(shingle_words)(F.col("text")))


def near_duplicate_groups(coded: DataFrame, max_bits: int = MAX_BITS, name: str = "code") -> DataFrame:
    """Rows of `with_fingerprints` with `fingerprint` (16 hex digits), `component_id` and `is_first`.

    `component_id` is the smallest doc_id of the group, null doc_ids aside;
    `is_first` is true for exactly one row of each group, the one with that id (of
    repeated rows, one). Null and empty texts have fingerprint zero and are linked
    like any other. Other columns are kept, so leave out those that are not
    needed; input columns with the new names are replaced. `name` is the column with
    the fingerprints, which is dropped. `max_bits` must be below the number of blocks.
    """
    if max_bits >= BLOCKS:
        raise ValueError(f"max_bits must be below {BLOCKS}")
    spark = coded.sparkSession
    row = free_name(coded, "row")
    path = f"{checkpoint_root(spark)}/simhash-{uuid.uuid4().hex}"
    (coded.drop("fingerprint", "component_id", "is_first")
     .withColumn(row, F.monotonically_increasing_id()).write.parquet(path))
    coded = spark.read.parquet(path)

    # The first row of each distinct fingerprint stands for all of its copies.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("doc_id"),
                           F.col(row).alias("row")))
    distinct = coded.groupBy(F.col(name).alias("code")).agg(first.alias("first"))
    roots = connected_components(_links(distinct.select("code"), max_bits)).withColumnRenamed("node", "code")
    rooted = distinct.join(roots, "code", "left").withColumn("root", F.coalesce("root", "code"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("_first"))
    least = free_name(coded, "least")
    groups = rooted.join(firsts, "root").select(F.col("code").alias(name), F.col("_first").alias(least))
    return (coded.join(groups, name)
            .withColumn("fingerprint", F.lower(F.lpad(F.hex(name), 16, "0")))
            .withColumn("component_id", F.col(f"{least}.doc_id"))
            .withColumn("is_first", F.col(row) == F.col(f"{least}.row"))
            .drop(name, row, least))
