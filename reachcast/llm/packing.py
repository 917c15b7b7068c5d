"""Packing documents into training sequences by hierarchical best fit.

Pieces of documents are dealt over partitions, and each packs its own, largest
first, into the fullest sequence with room. Sequences that are nearly full are
done. The others are treated as pieces themselves: fewer partitions, each as large
as before, pack them again, and so on up the tree, until one partition holds them
all or a round saves next to nothing. A sequence that was packed stays together,
so only the few underfull ones ever move.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachcast.llm.text import free_name, text_column
from reachcast.llm.token_cache import piece_encoder
from reachcast.session import checkpoint_root

SEQUENCE_TOKENS = 1024
# Sequences with less room than this are done.
LEAST_ROOM = 8
# Pieces that one task packs, about.
TASK_PIECES = 50_000
# A round that saves a smaller share of the sequences than this is the last.
LEAST_SAVING = 0.001


def token_pieces(df: DataFrame, tokenizer_json: str, end_id: int, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """`df` without its text, one row per piece: `piece`, `start`, `length` and `ids_crc32`.

    A document is its token ids and `end_id`; a null text has only that. Documents
    over `limit` ids are cut so that the first piece takes the odd rest and all
    others are full. Input columns with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))

    def cut(ids: bytes) -> list[dict]:
        size = len(ids) // 4
        starts = [0, *range(size % limit or limit, size, limit)]
        return [{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                for k, (a, b) in enumerate(zip(starts, [*starts[1:], size]))]

    @F.arrow_udf("array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint>>")
    def pieces(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(shared.value)
        return pa.array([cut(encoder.encode(text.as_py()) + end) for text in texts], kind)

    made = ["piece", "start", "length", "ids_crc32"]
    cut_up = df.drop(*made).withColumn("text", text_column(df)).withColumn("_pieces", pieces("text")).drop("text")
    # For a plain explode Spark would encode every text a second time, to filter empty lists.
    return cut_up.withColumn("_pieces", F.explode_outer("_pieces")).select("*", *[f"_pieces.{x}" for x in made]).drop("_pieces")


def _best_fit(sizes: np.ndarray, limit: int) -> np.ndarray:
    """A bin number for each size, in the given order: the fullest bin with room, or a new one."""
    bins = np.empty(len(sizes), np.int64)
    free: list[list[int]] = [[] for _ in range(limit + 1)]
    rooms = 0  # bit r is set while some bin has room r
    used = 0
    for i, size in enumerate(sizes.tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = limit, used, used + 1
        bins[i] = chosen
        free[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`, each piece's place in its sequence.

    `length` must be from 1 to `limit`. Within a sequence pieces lie without gaps
    from offset 0. Repeated rows are packed as pieces of their own. No pieces: no
    rows. Input columns with the new names are replaced.
    """
    spark = pieces.sparkSession
    folder = f"{checkpoint_root(spark)}/packing-{uuid.uuid4().hex}"
    pieces = pieces.drop("sequence_id", "offset")
    item = free_name(pieces, "item")
    pieces.withColumn(item, F.monotonically_increasing_id()).write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items = pd.concat([*batches, pd.DataFrame({"item": [], "size": []}, dtype="int64")])
        items = items.sort_values(["size", "item"], ascending=[False, True], ignore_index=True)
        if items.empty:
            return
        bins = pd.Series(_best_fit(items["size"].to_numpy(), limit))
        # A bin is named for its first item, which no other bin of any round has.
        yield items.assign(bin=items["item"].groupby(bins).transform("first"), filled=items["size"].groupby(bins).transform("sum"),
                           place=items["size"].groupby(bins).cumsum() - items["size"])

    # Full pieces are sequences already.
    items = pieces.filter(F.col("length") < limit).select(F.col(item).alias("item"), F.col("length").alias("size"))
    left = items.count()
    moves, step = [], 0
    while left:
        parts = -(-left // TASK_PIECES)
        dealt = items.repartition(parts, F.xxhash64("item", F.lit(step)))
        path = f"{folder}/round-{step}"
        dealt.mapInPandas(fit, "item bigint, size bigint, bin bigint, filled bigint, place bigint").write.parquet(path)
        packed = spark.read.parquet(path)
        moves.append(packed.select("item", "bin", "place"))
        items = (packed.filter(F.col("filled") <= limit - LEAST_ROOM).filter("item = bin")
                 .select("item", F.col("filled").alias("size")))
        before, left = left, items.count()
        if parts == 1 or before - left < LEAST_SAVING * before:
            break
        step += 1
    return _placed(pieces, item, moves)


def _placed(pieces: DataFrame, item: str, moves: list[DataFrame]) -> DataFrame:
    """Follow each piece through the rounds to its last sequence."""
    bin_, place = free_name(pieces, "bin"), free_name(pieces, "place")
    placed = pieces.withColumn("sequence_id", F.col(item)).withColumn("offset", F.lit(0).cast("bigint"))
    for move in moves:
        move = move.select(F.col("item").alias("sequence_id"), F.col("bin").alias(bin_), F.col("place").alias(place))
        placed = (placed.join(move, "sequence_id", "left")
                  .withColumn("offset", F.col("offset") + F.coalesce(place, F.lit(0)))
                  .withColumn("sequence_id", F.coalesce(bin_, "sequence_id")).drop(bin_, place))
    return placed.drop(item)
