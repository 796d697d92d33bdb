from pyspark.sql import functions as F

from cadence.operators import relational as rel


def test_top_k_per_group_with_a_hot_group(spark):
    # A third of the rows belong to group "hot"; ties in value go to the smaller id.
    rows = [("hot" if i % 3 == 0 else f"g{i % 5}", i, i % 17) for i in range(3000)]
    df = spark.createDataFrame(rows, "grp string, id long, v long").repartition(12)
    got = rel.top_k_per_group(df, ["grp"], [F.desc("v"), F.asc("id")], 3).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.grp, []).append((r["rank"], r.v, r.id))
    for grp, ranked in by_group.items():
        members = sorted(((v, i) for g, i, v in rows if g == grp), key=lambda t: (-t[0], t[1]))[:3]
        assert sorted(ranked) == [(n + 1, v, i) for n, (v, i) in enumerate(members)]
    plan = rel.top_k_per_group(df, ["grp"], [F.desc("v"), F.asc("id")], 3)._jdf.queryExecution().executedPlan()
    assert "WindowGroupLimit" in plan.toString()


def test_argmax_row_ties_and_nulls(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 5), (0, 4)], "id long, v long")
    assert [tuple(r) for r in rel.argmax_row(df, "v", [F.asc("id")]).collect()] == [(1, 5)]
    empty = spark.createDataFrame([(1, None)], "id long, v long")
    assert rel.argmax_row(empty, "v").count() == 0


def test_union_all_keeps_every_copy(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "k long, s string")
    b = spark.createDataFrame([("x", 1)], "s string, k long")
    assert sorted(tuple(r) for r in rel.union_all(a, b, a).collect()) == [(1, "x")] * 5


def test_filter_equals_never_matches_null(spark):
    df = spark.createDataFrame([("Shipped",), (None,), ("shipped",)], "STATUS string")
    assert rel.filter_equals(df, "STATUS", "Shipped").count() == 1


def test_top_k_ranked_numbers_from_one(spark):
    df = spark.createDataFrame([(w, c) for w, c in [("b", 3), ("a", 3), ("c", 1), ("d", 2)]], "w string, c long")
    got = [(r["rank"], r.w) for r in rel.top_k_ranked(df, [F.desc("c"), F.asc("w")], 3).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "d")]
