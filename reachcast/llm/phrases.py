"""Phrase collocations, counted in a dictionary of repeated chunks of text.

Corpora repeat themselves: sentences, headers and whole documents occur many times.
Each run of words is therefore parsed into chunks that end where the text itself
says so, after words with a certain hash, so that equal passages fall into equal
chunks wherever they stand. Neighbouring chunks overlap by all but one of the words
of the longest phrase, which keeps every phrase whole in one chunk; a phrase belongs
to the chunk that owns its first word, so overlaps count once. The distinct chunks
and how often each was parsed form the dictionary. Phrases are then counted in
distinct chunks only, weighted by these frequencies.

Most runs of words are rare, and no phrase occurs more often than the pairs of words
in it. A first pass over the dictionary therefore adds up hashes of pairs; the second
passes on only phrases whose pairs may all be frequent, and counts those exactly.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachcast.llm.text import text_column
from reachcast.session import checkpoint_root

MAX_WORDS = 3
# One word in so many ends a chunk.
TRIGGER = 16
# A run without such a word, as of one word repeated, is cut after so many.
MAX_CHUNK = 64
# Different chunks that a task counts before it passes them on.
BUFFERED = 500_000
# Bytes of chunks in which a task counts phrases at a time.
BLOCK_BYTES = 8_000_000
# The table of frequent pairs has 2 to this power bits at most, 32 MB. A fuller table lets more rare phrases be counted.
MAX_TABLE = 28
# Parts in which a language's candidates are ranked before its last ranking.
RANK_PARTS = 64

# Lower-cases A-Z and turns each character that ends a piece into a line feed.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9)


def chunks_of(text: bytes) -> Iterator[bytes]:
    """The chunks of a text in UTF-8: the words that a chunk owns, a line feed, and the next words that complete its phrases."""
    for piece in text.translate(_PLAIN).split(b"\n"):
        words = piece.split()
        start, last = 0, len(words)
        for end, word in enumerate(words, 1):
            if end == last or crc32(word) % TRIGGER == 0 or end - start == MAX_CHUNK:
                yield b" ".join(words[start:end]) + b"\n" + b" ".join(words[end:end + MAX_WORDS - 1])
                start = end


def chunk_dictionary(df: DataFrame) -> DataFrame:
    """The distinct chunks in the texts of (lang, text) and how often each was parsed: (lang, chunk, times).

    A null lang is `und`, a null text empty.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            keys = pa.array(list(found), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([keys, pa.array(list(found.values()), pa.int64())], ["key", "times"])

        for batch in batches:
            for lang, text in zip(*(batch[name].cast(pa.binary()).to_pylist() for name in ("lang", "text"))):
                for chunk in chunks_of(text):
                    found[lang + b"\t" + chunk] += 1
                if len(found) >= BUFFERED:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    # A tab ends the language's name in a key; chunks have none.
    lang = F.translate(F.coalesce(F.col("lang").cast("string"), F.lit("und")), "\t\n", "  ")
    parsed = df.select(lang.alias("lang"), text_column(df).alias("text")).mapInArrow(count, "key string, times bigint")
    return parsed.groupBy("key").agg(F.sum("times").alias("times")).select(
        F.substring_index("key", "\t", 1).alias("lang"), F.substring_index("key", "\t", -1).alias("chunk"), "times")


class Block(NamedTuple):
    """The words of many chunks one after the other, as places in a list of distinct words."""

    distinct: pa.Array
    word: np.ndarray
    chunk: np.ndarray
    # Whether the chunk owns the word; the next one owns its last words.
    owned: np.ndarray
    # Of each chunk.
    langs: pa.Array
    lang: np.ndarray
    times: np.ndarray

    def pairs(self) -> np.ndarray:
        """A hash of each word with the next one and the language."""
        of_word, of_lang = (np.fromiter(map(crc32, names.cast(pa.binary()).to_pylist()), np.uint64, len(names))
                            for names in (self.distinct, self.langs))
        words, mix = of_word[self.word], np.uint64(0x9E3779B97F4A7C15)
        return ((of_lang[self.lang[self.chunk[:-1]]] * mix + words[:-1]) * mix + words[1:]) * mix

    def joined(self) -> np.ndarray:
        """Whether each word and the next one are of the same chunk."""
        return self.chunk[1:] == self.chunk[:-1]


def blocks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The words of (lang, chunk, times), some `BLOCK_BYTES` at a time."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= BLOCK_BYTES:
            yield _block(held)
            held = []
    if sum(b.num_rows for b in held):
        yield _block(held)


def _block(batches: list[pa.RecordBatch]) -> Block:
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    parts = pc.split_pattern(pc.replace_substring(rows["chunk"], "\n", " \n "), " ")
    chunk = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy())
    words, langs = parts.flatten().dictionary_encode(), rows["lang"].dictionary_encode()
    word, distinct = words.indices.to_numpy().astype(np.int64), words.dictionary
    # Each chunk has one line feed, after the words it owns.
    ends = word == distinct.index("\n").as_py()
    real = ~ends & (word != distinct.index("").as_py())
    owned = np.cumsum(ends) == chunk
    return Block(distinct, word[real], chunk[real], owned[real], langs.dictionary,
                 langs.indices.to_numpy().astype(np.int64), rows["times"].to_numpy())


def _added_up(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the distinct keys: where each first stands and the sum of its times; and for each key its place among them."""
    _, first, place = np.unique(keys, return_index=True, return_inverse=True)
    total = np.zeros(len(first), np.int64)
    np.add.at(total, place, times)
    return first, total, place


def frequent_pairs(dictionary: DataFrame, least: int) -> DataFrame:
    """(pair): the hashes under which pairs of words occur `least` times or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            here = np.flatnonzero(block.joined() & block.owned[:-1])
            pairs = block.pairs()[here]
            first, total, _ = _added_up(pairs, block.times[block.chunk[here]])
            yield pa.RecordBatch.from_arrays([pa.array(pairs[first].view(np.int64)), pa.array(total)], ["pair", "times"])

    return (dictionary.mapInArrow(count, "pair bigint, times bigint").groupBy("pair").agg(F.sum("times").alias("times"))
            .filter(F.col("times") >= least).select("pair"))


def pair_table(pairs: DataFrame) -> np.ndarray:
    """A table of bits, 64 a number, with those set that the first bits of the hashes `pairs` name.

    It has about 32 bits a pair, up to 2 to the power `MAX_TABLE`.
    """
    power = min(max((32 * pairs.count()).bit_length(), 6), MAX_TABLE)
    table = np.zeros(2 ** (power - 6), np.uint64)
    slots = pairs.select(F.shiftrightunsigned("pair", 64 - power).alias("slot"))
    found = (slots.groupBy(F.shiftright("slot", 6).alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toArrow())
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def in_table(table: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Whether the table has the bit of each hash set."""
    slots = pairs >> np.uint64(64 - (len(table) * 64 - 1).bit_length())
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1


def phrase_counts(dictionary: DataFrame, table: np.ndarray, least: int) -> DataFrame:
    """(lang, phrase, words, f): phrases of up to `MAX_WORDS` words that occur `least` times or more.

    The phrase of no words counts the language's words, however few. `table` holds
    the pairs that occur as often; phrases with another pair are left out at once.
    """
    shared = dictionary.sparkSession.sparkContext.broadcast(table)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks_of(batches):
            goes_on = block.joined() & in_table(shared.value, block.pairs())
            goes_on = np.append(goes_on, False)
            at = np.flatnonzero(block.owned)
            same = block.lang[block.chunk[at]]
            for size in range(MAX_WORDS + 1):
                if size > 1:
                    longer = goes_on[at + size - 2]
                    at, same = at[longer], same[longer]
                if size:
                    # Equal phrases have equal numbers: that of all but the last word, and the last word.
                    same = same * len(block.distinct) + block.word[at + size - 1]
                first, total, same = _added_up(same, block.times[block.chunk[at]])
                begin = at[first]
                words = [block.distinct.take(pa.array(block.word[begin + k])) for k in range(size)]
                phrase = pc.binary_join_element_wise(*words, " ") if words else pa.array([""] * len(begin), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [block.langs.take(pa.array(block.lang[block.chunk[begin]])), phrase,
                     pa.array(np.full(len(begin), size, np.int32)), pa.array(total)], ["lang", "phrase", "words", "f"])

    return (dictionary.mapInArrow(count, "lang string, phrase string, words int, f bigint")
            .groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).filter((F.col("f") >= least) | (F.col("words") == 0)))


def _words(phrase: Column, n: Column) -> Column:
    """The first `n` words of a phrase, or the last if `n` is negative."""
    return F.call_function("substring_index", phrase, F.lit(" "), n)


def with_scores(cuts: DataFrame) -> DataFrame:
    """Add `score`, a * a / (l * r) in millionths, rounded down; exact for counts of up to 15 digits."""
    whole = "cast({} as decimal(15,0))".format
    return cuts.withColumn("score", F.expr(
        f"{whole('a')} * {whole('a')} * cast(1000000 as decimal(7,0)) div ({whole('l')} * {whole('r')})"))


def collocations(df: DataFrame, least: int = 10, top: int = 2000, inside_percent: int = 50) -> DataFrame:
    """Each language's `top` phrases of (lang, text) whose words occur together more than their parts would.

    Texts are cut at punctuation and line ends, with A-Z lower-cased. A phrase of two
    or three words that occurs `a` times, at least `least`, is a candidate. Cut in two
    parts that occur `l` and `r` times, it scores `a * a / (l * r)` in millionths, by
    its worst cut. A candidate goes if a longer one that holds it occurs at least
    `inside_percent` percent as often. Columns: lang, rank (from 1), phrase, a, l, r, n
    (words of the language) and score. A null lang is `und`, a tab or line feed in its name a space, a null text empty;
    repeated rows count again, other columns are not read; no candidates, no rows.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
    chunk_dictionary(df).write.option("compression", "zstd").parquet(f"{folder}/chunks")
    dictionary = spark.read.parquet(f"{folder}/chunks")
    frequent_pairs(dictionary, least).write.parquet(f"{folder}/pairs")
    table = pair_table(spark.read.parquet(f"{folder}/pairs"))
    # What a candidate is made of occurs at least as often as it does.
    phrase_counts(dictionary, table, least).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")
    # One row per language.
    sizes = counts.filter("words = 0").select("lang", F.col("f").alias("n"))

    candidates = counts.filter("words > 1").withColumnRenamed("f", "a")
    cuts = candidates.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = (cuts.withColumn("left", _words(F.col("phrase"), F.col("k")))
            .withColumn("right", _words(F.col("phrase"), F.col("k") - F.col("words"))))
    parts = counts.filter("words > 0").select("lang", "phrase", "f")
    cuts = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(parts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"]))
    scored = with_scores(cuts).groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.array(_words(F.col("phrase"), F.col("words") - 1), _words(F.col("phrase"), 1 - F.col("words")))
    holders = (candidates.filter("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("longer"))
               .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(holders, ["lang", "phrase"], "left")
            .filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    return (_first_by_rank(kept, top).join(sizes, "lang")
            .select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def _first_by_rank(kept: DataFrame, top: int) -> DataFrame:
    """The first `top` rows of each language with their `rank`; parts of a language are ranked first."""
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS))
    within = F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))
    best = kept.withColumn("part", part).withColumn("rank", within).filter(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    return best.withColumn("rank", rank).filter(F.col("rank") <= top)
