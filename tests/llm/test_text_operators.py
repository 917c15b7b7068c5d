"""Operators on document texts against plain Python versions, odd rows included."""

import re
import time
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from reachcast.llm import language, line_dedup, mixing, neighbours, order_minhash, quality, simhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({chr(k): chr(k + 32) for k in range(65, 91)})


def plain_fingerprint(text):
    words = WORD.findall((text or "").translate(UPPER))
    if not words:
        return 0
    shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(codes):
    """The smallest code that a chain of links of at most three bits reaches."""
    root = {code: code for code in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (a ^ b).bit_count() <= 3 and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def test_simhash_groups(documents):
    rows = simhash.near_duplicate_groups(simhash.with_fingerprints(documents, name="bits"), name="bits").collect()
    assert len(rows) == documents.count() and {r["code"] for r in rows} == {"clash"}
    assert all(r["fingerprint"] == f"{plain_fingerprint(r['text']):016x}" for r in rows)
    root = plain_groups({int(r["fingerprint"], 16) for r in rows})
    groups = {}
    for r in rows:
        groups.setdefault(root[int(r["fingerprint"], 16)], []).append(r)
    for members in groups.values():
        ids = [r["doc_id"] for r in members if r["doc_id"] is not None]
        assert {r["component_id"] for r in members} == {min(ids, default=None)}
        assert sum(r["is_first"] for r in members) == 1


def test_simhash_links_at_three_bits(spark):
    """Chains, a dense cluster and distant codes, given as fingerprints."""
    random = np.random.default_rng(1)
    centre = [int(x) for x in random.integers(0, 1 << 63, 30)]
    codes = {c ^ sum(1 << int(b) for b in random.choice(63, random.integers(0, 5), replace=False)) for c in centre for _ in range(12)}
    rows = [(k, code) for k, code in enumerate(sorted(codes))]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, code long")).collect()
    root = plain_groups(codes)
    first = {root[code]: min(k for k, c in rows if root[c] == root[code]) for code in codes}
    code_of = dict(rows)
    assert all(r["component_id"] == first[root[code_of[r["doc_id"]]]] for r in found)


def test_order_minhash(spark, documents):
    text = " ".join(f"w{k}" for k in range(400))
    half = text[:len(text) // 2]
    texts = [text, text, half + " " + " ".join(f"v{k}" for k in range(200)), " ".join(reversed(text.split())), "", None, "one", "a " * 5000]
    signed = order_minhash.add_fingerprint(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", "s")
    s = [r["s"] for r in signed.orderBy("id").collect()]
    pair = signed.alias("a").crossJoin(signed.alias("b")).select("a.id", F.col("b.id").alias("other"), order_minhash.likeness(F.col("a.s"), F.col("b.s")).alias("x"))
    like = {(r["id"], r["other"]): r["x"] for r in pair.collect()}
    assert s[0] == s[1] and like[0, 1] == 1 and s[4] == s[5] == [] and like[4, 5] == 1
    assert 0 < like[0, 2] < 0.4 and like[0, 3] == 0 and len(s[6]) == 1 and len(s[7]) > 30
    assert order_minhash.add_fingerprint(documents, "text", "s").count() == documents.count()


@pytest.mark.parametrize("ids", [[], [5], [3, 9], list(range(0, 3000, 3))])
def test_next_row(spark, ids):
    df = spark.createDataFrame([(k, f"t{k}") for k in ids], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: r["next_text"] for r in neighbours.with_next(df, "doc_id", ["text"], ranges=16).collect()}
    order = sorted(ids, reverse=True)
    assert found == {k: f"t{order[(at + 1) % len(order)]}" for at, k in enumerate(order)}


def test_line_dedup(documents, nothing):
    rows = line_dedup.remove_repeated_lines(documents).collect()
    assert len(rows) == documents.count()
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[8]["text"] == "" and by_id[9]["text"] == "" and by_id[0]["n_removed"] == by_id[7]["n_removed"] == 0
    assert by_id[None]["n_removed"] == 0 and by_id[4]["text"] == ""  # the null doc_id comes first
    assert by_id[19]["text"] == "" and by_id[11]["text"] is None and by_id[13]["text"] == " \n\t "
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_merged_windows(spark):
    passage = [f"line {k}" for k in range(6)]
    docs = [(1, "\n".join(["a", *passage, "b"])), (2, "\n".join(["c", *passage, "d", "line 1", "line 2"])), (3, "line 4\nline 5")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["text"] for r in rows] == [docs[0][1], "c\nd\nline 1\nline 2", "line 4\nline 5"]


def test_blank_lines_stay(spark):
    passage = "line 1\nline 2\n\nline 3"
    docs = [(1, passage), (2, f"a\n\nb\n\n{passage}\n \nc\n\n\nd\n"), (3, f"\n{passage}\n\n")]
    rows = line_dedup.remove_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["text"], r["n_removed"]) for r in rows] == [(passage, 0), ("a\n\nb\n\n \nc\n\n\nd\n", 4), ("", 7)]


def test_filter_after_line_dedup_keeps_it_fast(spark):
    """Filters on the results do not make the work grow with the square of a text's lines."""
    passage = "\n".join(f"line {k}" for k in range(3))
    own = "\n".join(f"own line {k}" for k in range(20_000))
    docs = spark.createDataFrame([(1, passage), (2, f"{passage}\n{own}")], "doc_id long, text string")
    start = time.monotonic()
    left = line_dedup.remove_repeated_lines(docs).filter("n_removed = 3 and text <> ''").collect()
    assert [r["text"] for r in left] == [own]
    assert time.monotonic() - start < 20


def test_order_minhash_of_texts_with_more_words_than_places(spark, monkeypatch):
    """However few places there are, moving a passage lowers the likeness."""
    monkeypatch.setattr(order_minhash, "PLACE_BITS", 6)
    words = [f"w{k}" for k in range(1000)]
    texts = [" ".join(words), " ".join(words[500:] + words[:500]), " ".join(words[:990])]
    signed = order_minhash.add_fingerprint(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), "text", "s")
    s = {r["id"]: set(r["s"]) for r in signed.collect()}
    assert len(s[0] & s[1]) < 0.7 * len(s[0]) and len(s[0] & s[2]) > 0.9 * len(s[0])


def test_language(spark, documents, nothing):
    """Two invented languages with words of their own."""
    random = np.random.default_rng(2)
    words = {"aa": ["kato", "mila", "posu", "tero"], "bb": ["schrum", "ächtz", "ungber", "pflith"]}
    rows = [(k, " ".join(random.choice(words[lang], 12)), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn(df.filter("doc_id < 80"))
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in language.predict(df.filter("doc_id >= 80"), model).collect())
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict(documents, model).collect()}
    assert odd[11] == odd[12] == odd[13] == "und" and odd[14] in words
    signs = spark.createDataFrame([("½ ²",), ("12 ①",), ("Ⅷ",), ("ª",)], "text string")
    assert [r["lang_pred"] == "und" for r in language.predict(signs, model).collect()] == [True, True, True, False]
    # The code length is the sum over all bytes, however long the text.
    text = "kato ächtz " * 20_000
    whole, part = language.code_lengths(model, text), language.code_lengths(model, text[:110])
    assert np.allclose(whole / part, 2000, rtol=0.05)
    assert language.predict(documents, language.learn(nothing)).filter("lang_pred <> 'und'").count() == 0


def test_quality_counts(documents):
    model = quality.fit([])
    for r in quality.judge(documents, model).collect():
        text = r["text"] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 8]) for k in range(len(words) - 7)) if len(words) < 10_000 else None
        if runs is not None:
            covered = {j for k in range(len(words) - 7) if runs[tuple(words[k:k + 8])] > 1 for j in range(k, k + 8)}
            assert r["n_repeat_words"] == len(covered)
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert not (r["base_failed"] and r["kept"]) and (r["n_words"] > 0 or not r["kept"])


def test_quality_learns_lines(spark):
    """Made-up prose beside made-up link lists."""
    good = [(k, "\n".join(f"This is sentence {j} of the text {k}, which goes on for a while." for j in range(6)), 1) for k in range(40)]
    bad = [(k, "\n".join(f"home | next | {j} | $$$ | page" for j in range(6)), 0) for k in range(40, 80)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = quality.learn(rows.filter("doc_id % 2 = 0"), rows)
    shares = {r["doc_id"]: r["content_share"] for r in quality.judge(rows, model).collect()}
    assert all((shares[k] > 0.5) == (k < 40) for k in shares)


def plain_targets(sizes):
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes))}
    capped = set()
    while True:
        rest = sum(sizes.values()) - 3 * sum(sizes[s] for s in capped)
        share = sum(weight[s] for s in sizes if s not in capped)
        target = {s: 3 * sizes[s] if s in capped else rest * weight[s] / share for s in sizes}
        over = {s for s in sizes if s not in capped and target[s] > 3 * sizes[s]}
        if not over:
            return target
        capped |= over


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 300, "d": 5}, {"a": 7}, {"a": 100, "b": 1, "c": 1, "d": 1, "e": 90}])
def test_targets(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(plain_targets(sizes))


def test_mix(spark, documents, nothing):
    rows = [(k, "word " * (1 + k % 50), ("a", "b", None)[k % 5 % 3]) for k in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).persist()
    for r in mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.02)
    assert mixed.filter("abs(copies - target / source_size) >= 1 or copies > 3").count() == 0
    assert mixing.emit_copies(mixed).count() == mixed.agg(F.sum("copies")).first()[0]
    odd = mixing.mix_sources(documents)
    assert odd.count() == documents.count() and mixing.mix_sources(nothing).count() == 0
    key = ["doc_id", "copies", "source_size"]
    assert sorted(map(str, odd.select(key).collect())) == sorted(map(str, mixing.mix_sources(documents.repartition(7)).select(key).collect()))
