import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from txnrisk.operators import quantiles
from txnrisk.sources.formats import create_small_table

PROBABILITIES = [0, 0.05, 0.5, 0.6, 0.999, 1]
ROW_COUNT = 60_001


@pytest.fixture(scope="module")
def table(spark):
    """Return a DataFrame large enough to trigger sample-based range pruning."""
    return spark.range(ROW_COUNT).selectExpr(
        "tan(id) AS heavy_tails",
        "double(if(id % 3 = 0, id, 0)) AS mostly_zero",
        "0.1D AS constant",
        "if(id % 9000 = 1, sin(id), NULL) AS rare",
        "CASE id % 4 WHEN 0 THEN double('nan') WHEN 1 THEN double('-inf') ELSE -id END AS dirty",
        "double(NULL) AS empty",
    )


def expected_percentiles(df):
    return {
        name: pytest.approx(
            np.quantile(values[np.isfinite(values)], PROBABILITIES), rel=1e-12
        )
        for name, values in df.drop("empty").toPandas().items()
    }


def test_column_percentiles_are_exact(table, at_any_size):
    assert quantiles.column_percentiles(
        table, table.columns, PROBABILITIES
    ) == expected_percentiles(table)


def test_column_percentiles_are_exact_with_inaccurate_sample_bounds(table, monkeypatch):
    monkeypatch.setattr(quantiles, "RANGE_STANDARD_ERRORS", 0)
    assert quantiles.column_percentiles(
        table, table.columns, PROBABILITIES
    ) == expected_percentiles(table)


@pytest.mark.parametrize("first", [-(2**63), -15_000, 2**62, 2**63 - ROW_COUNT])
def test_split_points_preserve_integer_precision(spark, first):
    fractions = [0, 1 / 3, 0.8]
    points = quantiles.split_points(
        spark.range(ROW_COUNT), {"key": col("id") + first}, fractions
    )
    assert points == {
        "key": [first + math.floor(fraction * ROW_COUNT) for fraction in fractions]
    }


def test_group_percentiles_are_weighted_by_count(spark, at_any_size):
    large_group = {n * 1.5: n % 4 + 1 for n in range(99)}
    groups = {"one": {5.0: 1}, "tied": {1.0: 7, 2.0: 2}, "big": large_group}
    records = [
        (name, *item) for name, counts in groups.items() for item in counts.items()
    ]
    counts_df = create_small_table(
        spark, records, "name string, value double, count long"
    )
    actual = quantiles.group_percentiles(
        counts_df, ["name"], {"q1": 0.25, "top": 0.8}
    ).collect()
    assert len(actual) == len(groups)
    for name, *result in actual:
        values = np.repeat(list(groups[name]), list(groups[name].values()))
        assert result == pytest.approx([len(values), *np.quantile(values, [0.25, 0.8])])
