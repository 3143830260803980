"""Model jobs: output shape, trivial-baseline checks and tuning laws."""

import os

import pytest
from pyspark.sql import functions as F
from swipeworks.plans import common
from swipeworks.plans.models import AmountModel, FraudModel, NotTrainedError
from swipeworks.sources.transactions import read_table


def test_untrained_models_refuse_to_score(spark, sf001):
    test = common.test_rows(spark, sf001)
    with pytest.raises(NotTrainedError):
        AmountModel().predict(test)
    with pytest.raises(NotTrainedError):
        FraudModel().predict(test)


@pytest.fixture(scope="module")
def small_grid(spark, data_root):
    # A cut-down copy of the model grid, made up for the test, so the tuning paths run quickly.
    grid = read_table(spark, os.path.join(data_root, "sf0.001"), "model_grid")
    return grid.withColumn("n_trees", F.lit(3)).withColumn("max_depth", F.lit(3))


def constant_rmse(spark, data_dir):
    """The error when every held-out row gets the mean training amount."""
    mean = common.train_rows(spark, data_dir).agg(F.avg("amt")).first()[0]
    return common.test_rows(spark, data_dir).agg(F.sqrt(F.avg((F.col("amt") - F.lit(mean)) ** 2))).first()[0]


def test_small_training_sets_need_no_pass_for_each_level(spark):
    rows = spark.range(3000).selectExpr("CAST(id % 10 < 3 AS DOUBLE) AS __label", "CAST(id % 10 AS DOUBLE) AS a", "CAST(id % 7 AS DOUBLE) AS b")
    jobs_so_far = lambda: max(spark.sparkContext.statusTracker().getJobIdsForGroup(None), default=0)
    rows.count()
    start = jobs_so_far()
    model = FraudModel(features=["a", "b"]).fit_learner(rows)
    assert 0 < jobs_so_far() - start < 30 and len(model.model.trees) == 30
    assert max(model.model.importances(), key=lambda x: x[1])[0] == "a"
