"""Scalar goldens: calendar, transforms, list parsing, metrics and blending."""

import math

import pytest

from reachcast.functions.lists import list_problem, parse_id_list
from reachcast.functions.time import COMPOUNDED, CYCLIC, day_of_week, harmonics, hour_of_day, is_weekend, scaled_hour
from reachcast.functions.transforms import box_cox, clip_unit, inverse_box_cox
from reachcast.operators.ensemble import ensemble_predict
from reachcast.operators.histogram import equal_width_histogram


def close(a, b, tol=1e-6):
    return a is not None and math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_calendar(spark):
    df = spark.createDataFrame([(h,) for h in (0, 6, 30, 120, 167, 168, -1)], "hour bigint")
    c0, c1 = harmonics("hour", CYCLIC)
    _, k1 = harmonics("hour", COMPOUNDED)
    rows = df.select("hour", hour_of_day("hour").alias("t"), day_of_week("hour").alias("d"),
                     is_weekend("hour").alias("w"), c0.alias("c0"), c1.alias("c1"), k1.alias("k1"),
                     scaled_hour("hour", COMPOUNDED).alias("s")).collect()
    got = {r["hour"]: r for r in rows}
    expected = {0: (0, 1, 0, 1, 0, 0, 0), 6: (6, 1, 0, 0, 1, 0.399740, 0.411234),
                30: (6, 2, 0, 0, 1, 0.884502, 2.056168), 120: (0, 6, 1, 1, 0, 0.932078, 8.224670),
                167: (23, 7, 1, 0.965926, -0.258819, -0.900262, 11.446000),
                168: (0, 1, 0, 1, 0, -0.868333, 11.514538)}
    for h, (t, d, w, c0v, c1v, k1v, sv) in expected.items():
        r = got[h]
        assert (r["t"], r["d"], r["w"]) == (t, d, w)
        assert close(r["c0"], c0v) and close(r["c1"], c1v) and close(r["k1"], k1v) and close(r["s"], sv)
    # Floor semantics: hour -1 is 23:00 on the last day of the previous week.
    assert (got[-1]["t"], got[-1]["d"]) == (23, 7)


def test_box_cox_and_inverse(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (0.25,), (1.0,)], "y double")
    got = [r[0] for r in df.select(box_cox("y", 0.23)).collect()]
    for g, e in zip(got, [-4.347826, -2.840275, -1.187016, 0.0]):
        assert close(g, e)
    s = spark.createDataFrame([(-5.0,), (-2.0,), (-1.0,), (1.0,), (float("nan"),)], "x double")
    rows = s.select(inverse_box_cox("x", 0.23).alias("v"),
                    inverse_box_cox("x", 0.23, signed=False).alias("u")).collect()
    for r, e in zip(rows, [-0.000262, 0.068627, 0.320983, 2.459755]):
        assert close(r["v"], e)
    assert rows[0]["u"] is None and rows[4]["v"] is None and rows[4]["u"] is None
    with pytest.raises(ValueError):
        box_cox("y", 0)


def test_clip_keeps_missing(spark):
    df = spark.createDataFrame([(-0.5,), (0.3,), (1.7,), (None,), (float("nan"),)], "x double")
    assert [r[0] for r in df.select(clip_unit("x")).collect()] == [0.0, 0.3, 1.0, None, None]


def test_list_parsing(spark):
    # Made-up packed lists covering every malformed shape.
    cases = [("1,2, 3", [1, 2, 3], None), ("5,5", [5, 5], None), ("1,2,", None, "bad_token"),
             ("1,n/a", None, "bad_token"), ("", None, "empty"), ("  ", None, "empty"),
             (None, None, "null"), ("99999999999999999999", None, "bad_token"), ("-4", [-4], None),
             (" +7 , 8 ", [7, 8], None), ("1,,2", None, "bad_token"), ("1 2", None, "bad_token"),
             ("\t1", [1], None), ("12\n", [12], None), ("1,x", None, "bad_token"), ("x", None, "bad_token"),
             ("0000000000000000000001,3", [1, 3], None),
             ("9223372036854775807", [9223372036854775807], None),
             ("1,9223372036854775808", None, "bad_token"),
             ("-9223372036854775808", [-9223372036854775808], None)]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    rows = df.select(parse_id_list("s").alias("a"), list_problem("s").alias("p")).collect()
    for r, (_, arr, prob) in zip(rows, cases):
        assert r["a"] == arr and r["p"] == prob


def test_lists_are_parsed_without_a_pattern_per_token(spark):
    df = spark.createDataFrame([("1,2",)], "s string").where(list_problem("s").isNull()).select(parse_id_list("s"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_replace" not in plan and "\\t" not in plan.split("split(")[1].split(")")[0]
    assert df.first()[0] == [1, 2]


def test_blend_inverts_before_averaging(spark):
    scores = spark.createDataFrame([(7, "at_least_one", 0, -1.0), (7, "at_least_one", 1, -2.0)],
                                   "campaign_id bigint, target string, member int, score double")
    r = ensemble_predict(scores).first()
    assert close(r["at_least_one"], 0.194805) and r["at_least_two"] is None and r["n_members"] == 2


def test_histogram_edges(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "v double")
    rows = {r["bin"]: r for r in equal_width_histogram(df, "v", count_name="n").collect()}
    assert len(rows) == 10 and rows[0]["n"] == 1 and rows[1]["n"] == 1 and rows[9]["n"] == 1
    assert sum(r["n"] for r in rows.values()) == 3 and close(rows[9]["upper"], 10.0)
    const = spark.createDataFrame([(5.0,), (5.0,)], "v double")
    c = {r["bin"]: r for r in equal_width_histogram(const, "v", count_name="n").collect()}
    assert close(c[0]["lower"], 4.5) and close(c[9]["upper"], 5.5) and sum(r["n"] for r in c.values()) == 2
