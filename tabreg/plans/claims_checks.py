"""Small Spark fits whose results have a closed form, as checks of the objectives
the full models optimize: a one-feature elastic net, a two-feature ridge and two
boosted depth-one trees on two binary categories. The reference SQL beside
this module states the closed forms."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.operators import dictionary as dic
from tabreg.operators.prepare import LABEL
from tabreg.plans.claims_tables import load


def _fit_linear(df: DataFrame, features: list[str], reg: float, alpha: float):
    rows = VectorAssembler(inputCols=features, outputCol="features").transform(df)
    lr = LinearRegression(featuresCol="features", labelCol=LABEL, regParam=reg, elasticNetParam=alpha,
                          maxIter=1000, tol=1e-10, fitIntercept=True, standardization=True)
    return lr.fit(rows)


def _usable(df: DataFrame, label: str, columns: list[str]) -> DataFrame:
    cond = F.col(label).isNotNull()
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(c)
    return df.where(cond).select(F.col(label).cast("double").alias(LABEL), *columns)


def linear_one_feature(spark: SparkSession, base_dir: str, feature: str = "cont7") -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    rows = _usable(lab, roles.label, [feature]).persist()
    fitted = _fit_linear(rows, [feature], 0.001, 0.001)
    n = rows.count()
    rows.unpersist()
    return spark.createDataFrame([(n, float(fitted.coefficients[0]), float(fitted.intercept))],
                                 "rows bigint, slope double, intercept double")


def ridge_two_features(spark: SparkSession, base_dir: str, features: tuple[str, str] = ("cont2", "cont7")) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    fitted = _fit_linear(_usable(lab, roles.label, list(features)), list(features), 0.001, 0.0)
    rows = [(f, float(c)) for f, c in zip(features, fitted.coefficients)] + [("(intercept)", float(fitted.intercept))]
    return spark.createDataFrame(rows, "term string, coefficient double")


def gbt_two_stumps(spark: SparkSession, base_dir: str, columns: tuple[str, str] = ("cat1", "cat12")) -> DataFrame:
    """Two boosted depth-one trees (step 0.1) on two categorical columns; one row
    per combination present with its rows and prediction."""
    lab, sco, roles = load(spark, base_dir)
    cols = list(columns)
    rows = lab.where(F.col(roles.label).isNotNull() & F.col(cols[0]).isNotNull() & F.col(cols[1]).isNotNull())
    rows = rows.select(F.col(roles.label).cast("double").alias(LABEL), *cols)
    dictionary = dic.category_dictionary([lab, sco], cols)
    indexer = dic.indexer_from_dictionary(dictionary, cols, handle_invalid="error")
    enc = VectorAssembler(inputCols=indexer.getOutputCols(), outputCol="features").transform(indexer.transform(rows))
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, maxIter=2, maxDepth=1, stepSize=0.1,
                       maxBins=32, seed=12345, lossType="squared")
    model = gbt.fit(enc)
    return (model.transform(enc).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("rows"), F.max("prediction").alias("prediction")))
