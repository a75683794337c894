import math
import re

import numpy as np

from tests.test_boosting import RECIPE, payments
from txnrisk.models import classifiers, penalty_path
from txnrisk.models.classifiers import Logistic
from txnrisk.models.preparation import FeatureScale, Preparation
from txnrisk.models.selection import CrossValidation


def test_all_fold_scans_use_same_generated_code(spark, monkeypatch, capsys):
    scanned_dfs = []
    original_optima = penalty_path._optima

    def spy_optima(df, start, penalties):
        if not df.is_cached:
            scanned_dfs.append(df)
        return original_optima(df, start, penalties)

    def get_generated_code(df):
        df.explain("codegen")
        return re.findall(r"^/\* \d+ \*/.*", capsys.readouterr().out, re.MULTILINE)

    monkeypatch.setattr(classifiers, "MAX_COPIED_ROWS", 0)
    monkeypatch.setattr(penalty_path, "_optima", spy_optima)
    with CrossValidation(payments(spark, 300), RECIPE, folds=2) as cv:
        cv.scores({"logistic": Logistic()})
        first_code, second_code = map(get_generated_code, scanned_dfs)
    assert first_code and first_code == second_code


def test_worker_standardizer_matches_spark_z_scores_exactly(spark):
    values = [0.1, -7.3, 0.0, 1e300, None, math.nan, math.inf, -math.inf]
    df = spark.createDataFrame(
        [(value, value) for value in values], "x double, fixed double"
    )
    preparation = Preparation(
        (FeatureScale("x", 0.3, 1 / 3, 0.7), FeatureScale("fixed", 2.0, 2.0))
    )
    actual = preparation.standardizer()(df.toArrow().columns)
    assert np.array_equal(np.transpose(actual), preparation.standardize(df).collect())
