import os

from incidata.operators import evaluation


def test_metrics_agree_with_evaluator(spark):
    from pyspark.ml.evaluation import RegressionEvaluator

    preds = spark.createDataFrame([(3.0, 2.5), (10.0, 12.0), (0.0, 1.0), (7.0, 7.0)], "total double, prediction double")
    ours = evaluation.regression_metrics(preds).collect()[0]
    ev = RegressionEvaluator(labelCol="total", predictionCol="prediction")
    assert ours.rmse == round(ev.setMetricName("rmse").evaluate(preds), 1)
    assert ours.mae == round(ev.setMetricName("mae").evaluate(preds), 1)


def test_hand_metrics_per_region(spark):
    preds = spark.createDataFrame([("a", 10.0, 8.0), ("a", 10.0, 14.0), ("b", 0.0, 1.0)], "region_code string, total double, prediction double")
    got = {r[0]: tuple(r)[1:] for r in evaluation.regression_metrics(preds, keys=["region_code"]).collect()}
    assert got == {"a": (3.2, 3.0, 30.0, 70.0, 2), "b": (1.0, 1.0, 100.0, 0.0, 1)}
