"""Token counts of whole texts by a two-tier table of word lengths.

For tokenizers that drop white space, a text has as many tokens as its words
have. The lengths of the corpus's most frequent words are worked out once and
sent to every worker; a worker encodes any other word when it first meets it and
remembers the length. No word is ever shuffled but for each partition's most
frequent ones.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words that the table holds, and that each partition proposes for it.
TABLE_WORDS = 50_000
# Lengths remembered per Python worker, about 100 bytes each.
MAX_WORDS = 2_000_000


def _tokenizer(tokenizer_json: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _measure(tokenizer, words: list[bytes]) -> list[int]:
    texts = [word.decode("utf-8", "replace") for word in words]
    return [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def frequent_words(df: DataFrame, words: int = TABLE_WORDS) -> list[bytes]:
    """The most frequent words of all texts, by each partition's own most frequent ones."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update((text.as_py() or "").encode().split())
                if len(found) > MAX_WORDS:
                    found = Counter(dict(heapq.nlargest(words, found.items(), key=lambda x: x[1])))
        top = heapq.nlargest(words, found.items(), key=lambda x: x[1])
        columns = [pa.array([w for w, _ in top], pa.binary()), pa.array([n for _, n in top], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    proposed = df.select("text").mapInArrow(count, "word binary, n bigint").filter("n > 1")
    top = proposed.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(words)
    return [bytes(row["word"]) for row in top.select("word").collect()]


@lru_cache(1)
def _worker_state(tokenizer_json: str) -> tuple:
    """One tokenizer and one table of remembered lengths per worker, kept from task to task."""
    return _tokenizer(tokenizer_json), {}


def count_tokens(df: DataFrame, tokenizer_json: str) -> DataFrame:
    """`df` with `n_bytes` (UTF-8) and `n_tokens` of its column `text`, null as empty.

    No begin, end or other special token is added. The tokenizer must drop white
    space, so that words are encoded apart. Other columns are kept; input columns
    with the new names are replaced.
    """
    words = frequent_words(df)
    table = dict(zip(words, _measure(_tokenizer(tokenizer_json), words)))
    shared = df.sparkSession.sparkContext.broadcast((tokenizer_json, table))
    kind = pa.struct([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    @F.arrow_udf("n_bytes bigint, n_tokens bigint")
    def measured(texts: pa.Array) -> pa.Array:
        source, frequent = shared.value
        tokenizer, seen = _worker_state(source)
        found = []
        for text in texts:
            data = (text.as_py() or "").encode("utf-8", "surrogatepass")
            words = data.split()
            tokens = 0
            rare = []
            for word, n in zip(words, map(frequent.get, words)):
                if n is None:
                    rare.append(word)
                else:
                    tokens += n
            new = [word for word in dict.fromkeys(rare) if word not in seen]
            if new:
                if len(seen) + len(new) > MAX_WORDS:
                    seen.clear()
                    new = list(dict.fromkeys(rare))
                seen.update(zip(new, _measure(tokenizer, new)))
            found.append({"n_bytes": len(data), "n_tokens": tokens + sum(map(seen.__getitem__, rare))})
        return pa.array(found, kind)

    return (df.drop("n_bytes", "n_tokens").withColumn("_counted", measured("text"))
            .select("*", "_counted.n_bytes", "_counted.n_tokens").drop("_counted"))
