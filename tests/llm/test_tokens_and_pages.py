"""Token jobs against the tokenizer itself, and main text of made-up pages."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachcast.llm import main_text, packing, token_counts, token_files
from reachcast.llm.dom import MARK, Page
from reachcast.llm.token_cache import PieceEncoder, read_tokenizer
from reachcast.llm.training_pages import training_page


def tokenizer(name):
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def byte_level():
    return tokenizer("byte_bpe_50k.json")


def ids(source, text):
    return np.array(Tokenizer.from_str(source).encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_pieces_equal_whole_texts(byte_level):
    chars = "ab 'sé\n.1½_-ª  \t\r ßλ日\x1c"
    draw = random.Random(3)
    texts = ["<|endoftext|> x", "", " ", *("".join(draw.choices(chars, k=draw.randint(1, 14))) for _ in range(5000))]
    encoder = PieceEncoder(byte_level)
    whole = Tokenizer.from_str(byte_level).encode_batch(texts, add_special_tokens=False)
    assert [t for t, x in zip(texts, whole) if np.array(x.ids, "<u4").tobytes() != encoder.encode(t)] == []


def test_token_files_round_trip(spark, documents, nothing, byte_level, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(documents, byte_level, 2, path)
    files = spark.read.parquet(path).join(token_files.read_starts(spark, path), "place").withColumn("crc", token_files.ids_crc32("ids"))
    rows = files.orderBy("place").collect()
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    start = 0
    for r in rows:
        wanted = ids(byte_level, texts[r["doc_id"]])
        assert r["ids"] == wanted.tolist() and r["start"] == start and r["n_tokens"] == len(wanted)
        assert r["crc"] == zlib.crc32(wanted.tobytes())
        start += len(wanted)
    keys = [r["doc_id"] for r in rows]
    assert keys == sorted(keys, key=lambda k: (k is not None, k)) and len(rows) == documents.count()
    token_files.write_tokens(nothing, byte_level, 2, path + "-none")
    assert spark.read.parquet(path + "-none").count() == 0


def test_token_counts(documents, nothing):
    source = tokenizer("word_bpe_49k.json")
    for r in token_counts.count_tokens(documents, source).collect():
        assert r["n_tokens"] == len(ids(source, r["text"])) - 1 and r["n_bytes"] == len((r["text"] or "").encode())
    assert token_counts.count_tokens(nothing, source).count() == 0


def test_packing(documents, nothing, byte_level):
    pieces = packing.token_pieces(documents, byte_level, 2, 64)
    packed = packing.pack(pieces, 64).collect()
    assert len(packed) == pieces.count()
    bins = {}
    for r in packed:
        bins.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(bins) <= 1.05 * sum(r["length"] for r in packed) / 64 + 2
    texts = {r["doc_id"]: ids(byte_level, r["text"]) for r in documents.collect()}
    for r in packed:
        assert r["ids_crc32"] == zlib.crc32(texts[r["doc_id"]][r["start"]:r["start"] + r["length"]].tobytes())
        assert r["piece"] == 0 or r["length"] == 64
    assert packing.pack(packing.token_pieces(nothing, byte_level, 2)).count() == 0


def test_best_fit_rounds(spark, monkeypatch):
    """Small tasks, so that leftovers travel through several rounds."""
    monkeypatch.setattr(packing, "TASK_PIECES", 50)
    sizes = np.random.default_rng(4).integers(1, 700, 2000).tolist()
    df = spark.createDataFrame([(k, n) for k, n in enumerate(sizes)], "doc_id long, length long")
    filled = packing.pack(df).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.filter("n > 1024 or n <> end").count() == 0
    assert filled.count() <= 1.03 * sum(sizes) / 1024


def test_decoding_drops_whole_subtrees():
    #        0 keeps 1 and 2; 2 is dropped although its child 3 alone looks good
    assert main_text.decode([-1, 0, 0, 2], np.array([0.0, 2.0, -5.0, 3.0])) == [True, True, False, False]


@pytest.mark.parametrize("html, texts", [
    ("<head><title>x</title><meta name=a><p>Article", ["Article"]),
    ("<html><head><style>p {}</style>\n<script>a</script> Words <b>only</b>", ["Words only"]),
    ("<head><title>x</title><noscript><p>No</noscript><link rel=a></head><body><p>Article", ["Article"]),
    ("<p>So <math><semantics><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a = 2</annotation></semantics></math> holds.", ["So a=2 holds."]),
])
def test_open_heads_and_formulas(html, texts):
    assert [text for _, text in Page(html).texts] == texts


def test_main_text(spark):
    model = main_text.train(spark, 300)
    right = wrong = missed = 0
    for seed in range(5000, 5100):
        html = training_page(seed)
        found = main_text.main_texts([html.replace(MARK, "data-x")], model)[0].split("\n")
        page = Page(html)
        wanted = [text for block, text in page.texts if page.marked[block]]
        right += len(set(found) & set(wanted))
        wrong += len(set(found) - set(wanted))
        missed += len(set(wanted) - set(found))
    assert right > 20 * (wrong + missed)
    page = "<title>t</title><nav><a href=/>Menu</a></nav><article><h1>Head &amp; tail</h1><p>One  two,\n three<br>four.<p>Five six seven.</article><footer>Foot"
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x"), (5, "<script>a<b</script>", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), model).orderBy("page_id").collect()
    assert found[0]["text"] == "Head & tail\nOne two, three four.\nFive six seven."
    assert [r["text"] for r in found[1:3]] == ["", ""] and found[4]["text"] == "" and found[0]["n_chars"] == len(found[0]["text"])
