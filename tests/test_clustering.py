import os

import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from incidata.operators import clustering
from incidata.plans import jobs

from .conftest import duck_over, rows


def _close(a, b, ndigits=9):
    def norm(r):
        return tuple(round(v, ndigits) if isinstance(v, float) else v for v in r)

    def key(r):
        return tuple(str(v) for v in r[:2])

    return sorted(map(norm, a), key=key) == sorted(map(norm, b), key=key)


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("cluster_profile", clustering.CLUSTER_PROFILE_SQL),
        ("row_silhouette", clustering.ROW_SILHOUETTE_SQL),
        ("cluster_box_stats", clustering.CLUSTER_BOX_STATS_SQL),
    ],
)
def test_matches_sql(spark, data_root, which, name, sql):
    d = os.path.join(data_root, which)
    assert _close(rows(getattr(jobs, name)(spark, d)), duck_over(d).execute(sql).fetchall())


def test_hand_silhouette(spark):
    pts = spark.createDataFrame([(0.0, 0.0, 0), (2.0, 0.0, 0), (10.0, 0.0, 1), (12.0, 0.0, 1), (50.0, 0.0, 2)],
                                "z_year double, z_total double, cluster int")
    got = [round(r.silhouette, 6) for r in clustering.row_silhouette(pts).orderBy("z_year").collect()]
    assert got[:4] == [0.967213, 0.95122, 0.95122, 0.967213] and got[4] == 0.0


def test_mean_silhouette_equals_evaluator(spark, sf_small):
    profile = clustering.period_assignment(jobs.cluster_profile(spark, sf_small))
    ours = rows(clustering.row_silhouette(profile).agg(F.avg("silhouette")))[0][0]
    vec = VectorAssembler(inputCols=list(clustering.POINT), outputCol="features").transform(profile)
    theirs = ClusteringEvaluator(predictionCol="cluster", distanceMeasure="squaredEuclidean").evaluate(vec)
    assert abs(ours - theirs) < 1e-9


def test_kmeans_recovers_planted_groups(spark):
    # Three well separated invented groups of points.
    data = [(float(g * 10 + (i % 3) * 0.1), float(g * -7 + (i % 2) * 0.1)) for g in range(3) for i in range(6)]
    pts = spark.createDataFrame(data, "z_year double, z_total double")
    model, cost = clustering.best_kmeans(pts, 3, restarts=3)
    labels = rows(clustering.assign(pts, model).select("z_year", "cluster"))
    by_group = {}
    for x, c in labels:
        by_group.setdefault(int(x // 10), set()).add(c)
    assert all(len(v) == 1 for v in by_group.values()) and len(set().union(*by_group.values())) == 3
    assert cost < 1.0


def test_choice_of_k_finds_planted_groups(spark):
    # Three well separated invented groups of points.
    data = [(float(g * 10 + (i % 3) * 0.1), float((g % 2) * 9 + (i % 2) * 0.1)) for g in range(3) for i in range(6)]
    scores = clustering.select_k(spark.createDataFrame(data, "z_year double, z_total double"), ks=range(2, 5), restarts=2).collect()
    assert [r.k for r in scores if r.chosen] == [3]
    assert max(scores, key=lambda r: r.score).k == 3
