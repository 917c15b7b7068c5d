"""The corpus pipeline from end to end on small made-up documents."""

import pytest

import corpus_pipeline


@pytest.fixture
def folder(spark, tmp_path):
    """Prose, junk, a near copy, odd texts, and columns with names that operators use inside."""
    prose = [" ".join(f"word{(k * 7 + j) % 97} goes with other{j % 13} things." for j in range(60)) for k in range(12)]
    junk = "\n".join(["$$$ | ### | &&&"] * 40)
    texts = [*prose, prose[0], prose[1] + " end", None, "", "short", *[junk] * 6]
    rows = [(k, text, "en", f"s{k % 2}", len(text or ""), "x", 1, 2) for k, text in enumerate(texts)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long, code string, bin int, place int"
    spark.createDataFrame(rows, kinds).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, int(k < 14)) for k in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_pipeline(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert rows and {(r["code"], r["bin"], r["place"]) for r in rows} == {("x", 1, 2)}
    assert {r["doc_id"] for r in rows} <= set(range(14)) and len({r["doc_id"] for r in rows}) > 5
    ends = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0) and r["offset"] + r["length"] <= 1024
        ends[r["sequence_id"]] = r["offset"] + r["length"]


def test_no_documents(spark, folder, nothing):
    docs = nothing.drop("row")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
