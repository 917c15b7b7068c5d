"""Shards along the Hilbert curve: the curve's own laws, equal sizes and what filters can skip."""

import numpy as np
import pytest

from reachcast.llm.sharding import hilbert_index, shard_by_curve, write_shards

TIES = ["text", "doc_id"]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_each_cell_and_moves_to_a_neighbour(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dimensions), -1).reshape(-1, dimensions)
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(len(cells)))
    path = cells[np.argsort(place)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("shards", [1, 5, 24, 40])
def test_shards_hold_every_row_once(documents, shards):
    """Nulls, ties, repeated rows and columns named like those the operator works with."""
    clashing = documents.selectExpr("*", "1 as curve", "2 as place", "3 as part", "4 as shard", "5 as cell_0", "6 as n", "7 as at")
    rows = shard_by_curve(clashing, ["lang", "source", "n_chars"], shards, TIES).collect()
    total = documents.count()
    assert len(rows) == total and {(r["curve"], r["place"], r["part"], r["cell_0"], r["n"], r["at"]) for r in rows} == {(1, 2, 3, 5, 6, 7)}
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(shards)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and sum(map(len, slots.values())) == total


def test_no_rows(nothing):
    assert shard_by_curve(nothing, ["lang", "source"], 4, TIES).count() == 0


def test_filters_on_any_dimension_skip_shards(spark, tmp_path):
    random = np.random.default_rng(5)
    # One source holds a third of all rows.
    rows = [(k, f"t{k}", f"s{random.integers(0, 20) if k % 3 else 7:02}", int(random.integers(0, 1000))) for k in range(4000)]
    sharded = shard_by_curve(spark.createDataFrame(rows, "doc_id long, text string, source string, size long"), ["source", "size"], 64, ["doc_id"])
    write_shards(sharded, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(r["doc_id"] for r in back.collect()) == list(range(4000))
    spans = back.groupBy("shard").agg({"size": "min", "source": "min"}).join(back.groupBy("shard").agg({"size": "max", "source": "max"}), "shard").collect()
    by_size = sum(r["min(size)"] <= 520 and r["max(size)"] >= 500 for r in spans)
    by_source = sum(r["min(source)"] <= "s03" <= r["max(source)"] for r in spans)
    assert len(spans) == 64 and by_size <= 24 and by_source <= 24
