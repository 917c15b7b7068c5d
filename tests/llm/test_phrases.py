"""Collocations against the SQL that states them, and chunks against the text they are parsed from."""

import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from inputs import data_dir
from reachcast.llm import phrases
from reachcast.llm.sql import COLLOCATIONS


UPPER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def by_sql(folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    return sorted(con.execute(COLLOCATIONS).fetchall())


def by_hand(rows):
    """Counts of all runs of one to three words per language, and the collocations they give."""
    counts = {}
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").encode().translate(UPPER).decode()):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts.setdefault(lang or "und", Counter()).update(zip(*[words[k:] for k in range(size)]))
    found = []
    for lang, f in counts.items():
        n, ranked = sum(x for run, x in f.items() if len(run) == 1), []
        for run, a in f.items():
            longer = [x for other, x in f.items() if len(other) == 3 and run in (other[:2], other[1:])] if len(run) == 2 else []
            if len(run) > 1 and a >= 10 and not any(100 * x >= 50 * a for x in longer if x >= 10):
                score, k = min((10**6 * a * a // (f[run[:k]] * f[run[k:]]), k) for k in range(1, len(run)))
                ranked.append((-score, -a, " ".join(run).encode(), f[run[:k]], f[run[k:]]))
        found += [(lang, rank, run.decode(), -a, l, r, n, -score) for rank, (score, a, run, l, r) in enumerate(sorted(ranked)[:2000], 1)]
    return sorted(found)


def test_chunks_own_each_word_once():
    text = "One two THREE four five six. Seven eight\tnine, " + "again " * 500 + "; é É x\u00a0y"
    chunks = list(phrases.chunks_of(text.encode()))
    owned = [word for chunk in chunks for word in chunk.partition(b"\n")[0].split(b" ")]
    assert owned == text.encode().lower().translate(None, b".,;").split()
    assert max(len(chunk.partition(b"\n")[0].split()) for chunk in chunks) <= phrases.MAX_CHUNK
    assert list(phrases.chunks_of(b"")) == list(phrases.chunks_of(b" .\n. ")) == []
    rows = pa.record_batch({"lang": ["en"] * len(chunks), "chunk": [chunk.decode() for chunk in chunks], "times": [1] * len(chunks)})
    block, = phrases.blocks_of(iter([rows, rows.slice(0, 0)]))
    assert [block.distinct[int(word)].as_py().encode() for word in block.word[block.owned]] == owned
    assert list(phrases.blocks_of(iter([rows.slice(0, 0)]))) == []


def test_table_keeps_every_frequent_pair(spark, monkeypatch):
    """A full table of few bits lets all phrases through, so that counts stay the same."""
    pairs = np.random.default_rng(1).integers(-2**63, 2**63, 5000)
    frame = spark.createDataFrame([(int(pair),) for pair in pairs], "pair long")
    table = phrases.pair_table(frame)
    assert phrases.in_table(table, pairs.view(np.uint64)).all()
    assert phrases.in_table(table, np.random.default_rng(2).integers(0, 2**63, 5000).view(np.uint64)).mean() < 0.1
    monkeypatch.setattr(phrases, "MAX_TABLE", 6)
    small = phrases.pair_table(frame)
    assert len(small) == 1 and phrases.in_table(small, pairs.view(np.uint64)).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sql(spark, folder):
    found = phrases.collocations(spark.read.parquet(f"{data_dir(folder)}/documents.parquet"))
    assert sorted(map(tuple, found.collect())) == by_sql(data_dir(folder)) != []


def test_odd_rows(spark, documents, nothing):
    """Nulls, ties, repeated rows, one word repeated 80,000 times, and columns with names used inside."""
    clashing = documents.selectExpr("*", "1 as phrase", "2 as f", "3 as n", "4 as part")
    found = phrases.collocations(clashing)
    assert sorted(map(tuple, found.collect())) == by_hand(documents.select("lang", "text").collect()) != []
    assert phrases.collocations(nothing).count() == 0


def test_large_counts_are_exact(spark):
    """Counts whose products pass 64 bits."""
    a, b = 4_000_000_007, 5_000_000_029
    dictionary = spark.createDataFrame([("en", "x y\n", a), ("en", "x\n", b - a), ("en", "y\n", 3)], "lang string, chunk string, times long")
    table = phrases.pair_table(phrases.frequent_pairs(dictionary, 1))
    counts = {r["phrase"]: r["f"] for r in phrases.phrase_counts(dictionary, table, 1).collect()}
    assert counts == {"x y": a, "x": b, "y": a + 3, "": a + b + 3}
    scored = phrases.with_scores(spark.createDataFrame([(a, b, a + 3)], "a long, l long, r long")).first()
    assert scored["score"] == 10**6 * a * a // (b * (a + 3))
