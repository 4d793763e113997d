"""Jobs that show what the claim attributes say about the settled loss, and where models err."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.wide import long_values
from tabreg.operators import associations
from tabreg.operators import models as M
from tabreg.operators.prepare import split_column
from tabreg.operators.target_means import other_row_means
from tabreg.plans.claims_models import fit_default, pipeline, prepare
from tabreg.plans.claims_tables import load

#: The columns that models leave out, encoded by the mean loss of other claims.
HIGH_CARDINALITY_ENCODE_SQL = """
WITH known AS (SELECT id, loss, {columns} FROM claims_labeled WHERE loss IS NOT NULL AND NOT isnan(loss)),
known_long AS (FROM known UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))),
every AS (SELECT 'labeled' AS source, id, {columns} FROM claims_labeled
          UNION ALL SELECT 'scoring', id, {columns} FROM claims_scoring),
every_long AS (FROM every UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns})))
SELECT source, id, column_name,
       (SELECT count(*) FROM known_long k WHERE k.column_name = e.column_name AND k.value IS NOT DISTINCT FROM e.value
        AND k.id <> e.id) AS other_rows,
       coalesce((SELECT avg(loss) FROM known_long k WHERE k.column_name = e.column_name
                 AND k.value IS NOT DISTINCT FROM e.value AND k.id <> e.id),
                (SELECT avg(loss) FROM known k WHERE k.id <> e.id)) AS encoded
FROM every_long e
""".format(columns="cat109, cat110, cat112, cat113, cat116")

_CONTINUOUS = [f"cont{i}" for i in range(1, 15)] + ["loss"]
_PAIR_SQL = """
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS rows,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM claims_labeled WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND NOT isnan({a}) AND NOT isnan({b})"""
#: Pearson correlation of every two continuous columns over the rows that have both.
NUMERIC_CORRELATIONS_SQL = " UNION ALL ".join(
    _PAIR_SQL.format(a=a, b=b) for i, a in enumerate(_CONTINUOUS) for b in _CONTINUOUS[i + 1:])

#: Settled loss for each value of each categorical column.
LOSS_BY_CATEGORY_SQL = """
WITH known AS (SELECT loss, COLUMNS('cat.*') FROM claims_labeled WHERE loss IS NOT NULL AND NOT isnan(loss)),
long AS (FROM known UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS('cat.*'))))
SELECT column_name, value, count(*) AS rows, avg(loss) AS mean_loss, stddev_pop(loss) AS stddev_loss,
       avg(loss) / nullif((SELECT avg(loss) FROM known), 0) AS ratio
FROM long GROUP BY ALL
"""


def high_cardinality_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """The excluded categorical columns as numbers that a model can take: for each claim the mean
    loss of other claims with the same value."""
    lab, sco, roles = load(spark, base_dir)
    return other_row_means(lab, sco, list(roles.excluded), roles.key, roles.label)


def numeric_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which continuous columns say the same, and which go with the loss?"""
    lab, _, roles = load(spark, base_dir)
    return associations.correlations(lab, [*roles.continuous, roles.label])


def loss_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which attributes matter: how does the loss differ between a column's values?"""
    lab, _, roles = load(spark, base_dir)
    found = associations.target_by_category(lab, list(roles.categorical), roles.label)
    return found.withColumnsRenamed({"mean": "mean_loss", "spread": "stddev_loss"})


def category_associations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which categorical attributes are redundant: how strongly does every pair depend on each other?"""
    lab, _, roles = load(spark, base_dir)
    return associations.category_associations(lab, list(roles.categorical))


def bias_by_category(rows: DataFrame, columns: list[str], label: str, predictions: list[str]) -> DataFrame:
    """(model, column_name, value, rows, mean_loss, mean_prediction, bias) for each of the ``predictions``
    columns and every value of ``columns`` in ``rows``, null included."""
    found = long_values(rows, columns, keep=[label, *predictions]).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(label).alias("mean_loss"), *[F.avg(p).alias(p) for p in predictions])
    return (found.unpivot(["column_name", "value", "rows", "mean_loss"], predictions, "model", "mean_prediction")
            .select("model", "column_name", "value", "rows", "mean_loss", "mean_prediction",
                    (F.col("mean_prediction") - F.col("mean_loss")).alias("bias")))


def segment_bias(spark: SparkSession, base_dir: str) -> DataFrame:
    """For which claims is a model too dear or too cheap? Validation claims by every categorical value,
    those of columns that are no features as well."""
    p = prepare(spark, base_dir)
    key, label, cats = p.roles.key, p.roles.label, list(p.roles.categorical)
    rows = p.labeled.where(M.clean_condition(p.labeled, p.roles)).where(split_column(key) == "validation")
    train = p.design.where("split = 'train'")
    kinds = ["linear", "gbt"]
    for kind in kinds:
        model = pipeline(p, fit_default(p, kind, train))
        rows = M.predict(model, rows, p.roles, output=kind).select(*p.labeled.columns, *kinds[:kinds.index(kind) + 1])
    p.release()
    return bias_by_category(rows.select(*cats, label, *kinds).persist(), cats, label, kinds)


def price_reasons(spark: SparkSession, base_dir: str, reasons: int = 5) -> DataFrame:
    """Why does an open claim get its price? The features that move the linear model's price furthest from
    the average: coefficient times the distance from the feature's mean over the fit rows. One row for
    each claim and reason; claims without a price have none."""
    p = prepare(spark, base_dir)
    fitted = fit_default(p, "linear")
    means = p.design.select(Summarizer.mean(F.col("features"))).first()[0].toArray()
    p.release()
    features = F.array(*[F.struct(F.lit(n).alias("feature_name"), F.lit(float(c)).alias("weight"), F.lit(float(m)).alias("mean"))
                         for n, c, m in zip(p.roles.encoded_features, fitted.coefficients.toArray(), means)])
    stored = F.array(*[F.col(c) for c in p.roles.categorical_features], *[F.lit(None).cast("string")] * len(p.roles.continuous_features))
    priced = M.predict(pipeline(p, fitted), p.scoring.dropDuplicates([p.roles.key]), p.roles, output="loss").where("loss is not null")
    rows = priced.select(p.roles.key, "loss", stored.alias("stored"), vector_to_array("features").alias("x"))

    def reason(feature, i):
        moved = feature["weight"] * (F.col("x")[i] - feature["mean"])
        return F.struct((-F.abs(moved)).alias("order"), feature["feature_name"].alias("feature_name"),
                        F.col("stored")[i].alias("category"), moved.alias("contribution"))

    ranked = F.slice(F.array_sort(F.transform(features, reason)), 1, reasons)
    return (rows.select(p.roles.key, "loss", F.posexplode(ranked).alias("at", "r"))
            .select(p.roles.key, (F.col("at") + 1).alias("rank"), "r.feature_name", "r.category", "r.contribution", "loss"))
