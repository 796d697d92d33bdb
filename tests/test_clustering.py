import pytest
from pyspark.sql import functions as F

from cadence.operators import clustering, features
from cadence.plans import clustering as plans
from cadence.sources.csv import write_csv
from cadence.sources.tables import read_table
from oracle import assert_same_rows, duck

CASES = [
    (plans.assembled_features, plans.ASSEMBLED_FEATURES_SQL, False),
    (plans.label_index, plans.LABEL_INDEX_SQL, False),
    (plans.minmax_scaled_points, plans.MINMAX_SCALED_POINTS_SQL, False),
    (plans.silhouette_by_label, plans.SILHOUETTE_BY_LABEL_SQL, True),
]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, request, folder, job, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path), duck(path), sql, ordered=ordered, rel=1e-9)


def test_typed_csv_binds_by_position(spark, odd_dir, tmp_path):
    out = str(tmp_path / "pts")
    pts = read_table(spark, odd_dir, plans.POINTS_2D).select(F.col("a").alias("x1"), F.col("b").alias("x2"), "LABEL")
    write_csv(pts, out)
    loaded = plans.points_csv_load_typed(spark, out)
    assert loaded.is_cached
    assert_same_rows(loaded, duck(odd_dir), plans.POINTS_CSV_SQL)


def test_typed_csv_is_permissive(spark, tmp_path):
    path = tmp_path / "p.csv"
    # Made-up rows: a bad number and an extra trailing field.
    path.write_text("p,q,r\n1.5,oops,Fatal\n2.0,3.0,Ok,extra\n")
    rows = plans.points_csv_load_typed(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [(1.5, None, "Fatal"), (2.0, 3.0, "Ok")]


@pytest.fixture(scope="module")
def fitted_2d(spark, sf_dir):
    return clustering.fit_kmeans(read_table(spark, sf_dir, plans.POINTS_2D), plans.XY, 5)


def test_centers_are_sorted_means_of_their_points(fitted_2d):
    assigned = fitted_2d.assignments()
    arr = features.as_array(clustering.SCALED)
    per_cluster = assigned.groupBy("cluster").agg(F.avg(arr[0]).alias("a"), F.avg(arr[1]).alias("b"))
    means = per_cluster.orderBy("cluster").collect()
    assert [r.cluster for r in means] == [0, 1, 2, 3, 4]
    for r, c in zip(means, fitted_2d.centers):
        assert (r.a, r.b) == pytest.approx(tuple(c), abs=1e-9)
    assert fitted_2d.centers == sorted(fitted_2d.centers)


def test_original_scale_centres_are_means_in_input_units(spark, sf_dir, fitted_2d):
    orig = clustering.centers(fitted_2d, plans.XY, original_scale=True).orderBy("cluster").collect()
    per_cluster = fitted_2d.assignments().groupBy("cluster").agg(F.avg("a").alias("a"), F.avg("b").alias("b"))
    means = per_cluster.orderBy("cluster").collect()
    for o, m in zip(orig, means):
        assert (o.a, o.b) == pytest.approx((m.a, m.b), rel=1e-9)


def test_sizes_sum_to_complete_rows(spark, sf_dir):
    sizes = plans.kmeans_cluster_sizes(spark, sf_dir).collect()
    complete = features.complete_rows(read_table(spark, sf_dir, plans.POINTS_2D), plans.XY).count()
    assert len(sizes) == 5 and sum(r.rows for r in sizes) == complete


def test_label_aware_clusters(spark, sf_dir):
    counts = {r.cluster: r.fatal_rows for r in plans.kmeans_fatal_counts(spark, sf_dir).collect()}
    top = plans.kmeans_top_fatal_clusters(spark, sf_dir).collect()
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:2]
    assert [r.rank for r in top] == [1, 2] and [r.fatal_rows for r in top] == [v for _, v in ranked]


def test_silhouette_sweep_peaks_at_planted_groups(spark, sf_dir):
    sweep = {r.k: r.silhouette for r in plans.silhouette_sweep(spark, sf_dir, 3, 7).collect()}
    assert sorted(sweep) == [3, 4, 5, 6, 7] and max(sweep, key=sweep.get) == 5
    single = plans.silhouette_score_kmeans(spark, sf_dir).collect()[0]
    assert single.silhouette == pytest.approx(sweep[5], rel=1e-9) and single.silhouette > 0.9


@pytest.mark.parametrize("partitions", [1, 4, 6, 16])
def test_sweep_finds_the_planted_groups_for_any_partitioning(spark, sf_dir, partitions):
    points = read_table(spark, sf_dir, plans.POINTS_2D).repartition(partitions, "point_id")
    sweep = {r.k: r.silhouette for r in clustering.silhouette_sweep(points, plans.XY, 3, 7).collect()}
    assert max(sweep, key=sweep.get) == 5 and sweep[5] > 0.9


def test_fits_above_their_neighbours_are_doubtful():
    assert clustering.doubtful_fits({2: 90.0, 3: 50.0, 4: 30.0, 5: 29.0, 6: 4.0}) == [5]
    assert clustering.doubtful_fits({2: 90.0, 3: 50.0, 4: 20.0, 5: 5.0, 6: 4.5, 7: 5.1}) == [7]
    assert clustering.doubtful_fits({4: 3.0}) == []


def test_sweep_rejects_one_cluster(spark, sf_dir):
    with pytest.raises(ValueError):
        clustering.silhouette_sweep(read_table(spark, sf_dir, plans.POINTS_2D), plans.XY, 1, 3)


def test_constant_feature_scales_to_half(spark):
    df = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0), (2.0, 7.0)], "a double, b double")
    _, scaled = features.fit_scaling(df, ["a", "b"])
    got = sorted(tuple(r[0]) for r in scaled.select(features.as_array("scaled")).collect())
    assert got == [(0.0, 0.5), (0.5, 0.5), (1.0, 0.5)]


def brute_force_silhouette(points, labels):
    import numpy as np

    pts, lab = np.asarray(points), np.asarray(labels)
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    scores = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            scores.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(lab.tolist()) if c != lab[i])
        scores.append((b - a) / max(a, b))
    return float(np.mean(scores))


def test_silhouette_matches_pairwise_brute_force(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    centres = [(0.0, 0.0), (5.0, 1.0), (2.0, 6.0)]
    rows, pid = [], 0
    for cx, cy in centres:
        for x, y in rng.normal(0, 0.8, size=(25, 2)):
            rows.append((pid, float(cx + x), float(cy + y)))
            pid += 1
    rows.append((pid, 20.0, 20.0))  # a lone far point: its own cluster when k = 4
    df = spark.createDataFrame(rows, "point_id long, a double, b double")
    for k in (3, 4):
        fitted = clustering.fit_kmeans(df, ["a", "b"], k)
        assigned = fitted.assignments()
        got = clustering.silhouette(assigned)
        local = assigned.select("point_id", features.as_array(clustering.SCALED).alias("v"), "cluster").collect()
        want = brute_force_silhouette([r.v for r in local], [r.cluster for r in local])
        assert got == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_result_shapes(spark, sf_dir):
    assert plans.kmeans_centers_2d(spark, sf_dir).columns == ["cluster", "a", "b"]
    assert plans.kmeans_centers_2d(spark, sf_dir).count() == 5
    assert plans.kmeans_centers_3d(spark, sf_dir).count() == 5
    assert plans.kmeans_3d_centers_original_scale(spark, sf_dir).columns == ["cluster", "a", "b", "c"]
    assert plans.kmeans_top_fatal_clusters(spark, sf_dir).count() == 2
    sweep = plans.silhouette_sweep(spark, sf_dir).collect()
    assert [r.k for r in sweep] == list(range(2, 14))
    best = plans.silhouette_best_k(spark, sf_dir).collect()[0]
    assert best.k == 5 and best.silhouette == max(r.silhouette for r in sweep)


def test_scaled_centres_lie_in_unit_square_and_map_back_inside_data(spark, sf_dir):
    scaled = plans.kmeans_centers_3d(spark, sf_dir).collect()
    assert all(0.0 <= v <= 1.0 for r in scaled for v in (r.a, r.b, r.c))
    pts = read_table(spark, sf_dir, plans.POINTS_3D)
    lo = pts.agg(*[F.min(c).alias(c) for c in plans.XYZ]).collect()[0]
    hi = pts.agg(*[F.max(c).alias(c) for c in plans.XYZ]).collect()[0]
    for r in plans.kmeans_3d_centers_original_scale(spark, sf_dir).collect():
        assert all(lo[c] <= r[c] <= hi[c] for c in plans.XYZ)


@pytest.mark.parametrize("partitions", [1, 4, 6, 16])
@pytest.mark.parametrize("table,cols", [("points_2d", ["a", "b"]), ("points_3d", ["a", "b", "c"])])
def test_clustering_does_not_depend_on_partitions(spark, odd_dir, table, cols, partitions):
    from cadence.operators import clustering as ops
    from cadence.sources.tables import read_table

    points = read_table(spark, odd_dir, table)
    one = ops.fit_kmeans(points.repartition(1), cols)
    many = ops.fit_kmeans(points.repartition(partitions, "point_id"), cols)
    for x, y in zip(one.centers, many.centers):
        assert x == pytest.approx(y, abs=1e-6)
