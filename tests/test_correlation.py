"""Test correlation matrices against pandas and Spark ML."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Correlation

from vitrine.operators.correlation import approx_spearman, pearson, spearman

METHODS = {
    "pearson": lambda df: pearson(df.drop("id")),
    "spearman": lambda df: spearman(df, "id"),
    "approx_spearman": lambda df: approx_spearman(df.drop("id")),
}


def compute_correlation_matrix(spark, method, pandas_df):
    df = spark.createDataFrame(pandas_df.assign(id=range(len(pandas_df))))
    result = METHODS[method](df).toPandas()
    return result.pivot(index="dim_a", columns="dim_b", values="coefficient").to_numpy(
        float
    )


@pytest.fixture(scope="module")
def measurements():
    rng = np.random.default_rng(5)
    base = rng.normal(size=4000)
    return pd.DataFrame(
        {
            "plain": base,
            "heavy_tailed": np.exp(3 * base + rng.normal(size=base.size)),
            "far_from_zero": 1e9 - base + rng.normal(size=base.size),
            "tiny": 1e-12 * (base + rng.normal(size=base.size)),
            "tied": np.floor(base),
            "nearly_always_zero": np.where(np.abs(base) > 3.2, base, 0.0),
            "constant": 0.1,
        }
    )


@pytest.mark.parametrize(
    "method, tolerance",
    [("pearson", 1e-7), ("spearman", 1e-12), ("approx_spearman", 0.005)],
)
def test_matrices_match_pandas(spark, measurements, method, tolerance):
    expected = measurements.corr(method.removeprefix("approx_")).to_numpy(copy=True)
    np.fill_diagonal(expected, 1.0)
    actual = compute_correlation_matrix(spark, method, measurements)

    np.testing.assert_allclose(actual, expected, atol=tolerance, rtol=0)
    np.testing.assert_array_equal(actual, actual.T)


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_matrices_match_spark_ml(spark, measurements, method):
    pandas_df = measurements[["plain", "heavy_tailed", "tied"]].head(50)
    vectors_df = spark.createDataFrame(
        [(Vectors.dense(row),) for row in pandas_df.to_numpy()], ["v"]
    )
    expected = Correlation.corr(vectors_df, "v", method).first()[0].toArray()
    np.testing.assert_allclose(
        compute_correlation_matrix(spark, method, pandas_df), expected, atol=1e-12
    )


@pytest.mark.parametrize("method", METHODS)
def test_off_diagonal_is_undefined_for_single_row(spark, method):
    actual = compute_correlation_matrix(
        spark, method, pd.DataFrame({"a": [1.0], "b": [2.0]})
    )
    np.testing.assert_array_equal(actual, [[1.0, np.nan], [np.nan, 1.0]])


@pytest.mark.parametrize("magnitude", [1e160, 1e-170, 2e307, 1e-320])
def test_pearson_is_numerically_stable_at_extreme_magnitudes(spark, magnitude):
    rows = [(n * magnitude, -n * magnitude) for n in (1.0, -8.0, 4.0)]
    matrix = pearson(spark.createDataFrame(rows, "a double, b double"))
    assert matrix.where("dim_a < dim_b").first().coefficient == pytest.approx(-1)
