"""Whole jobs on small generated claim tables, with small trees."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabreg.operators import associations
from tabreg.operators.target_means import other_row_means
from tabreg.plans import claims_analysis, claims_models, claims_tables
from tabreg.roles import ColumnRoles, role_table

from compare import assert_close, duck
from wide_fixture import EXCLUDED, wide_table

GRID = [(1, "linear", 0.001, 0.001, 1000, 1e-6, None, None, None, True), (2, "linear", 5000.0, 0.0, 100, None, None, None, None, False),
        (3, "gbt", None, None, 2, None, 3, 32, 0.1, True), (4, "gbt", None, None, 4, None, 3, None, 0.1, False)]
GRID_SCHEMA = ("grid_id long, model string, reg_param double, elastic_net_param double, max_iter int, tol double, max_depth int, "
               "max_bins int, step_size double, is_reference boolean")


@pytest.fixture(scope="module")
def claims(spark, tmp_path_factory):
    """Made-up claims: 20 ids occur twice, 15 rows can't be used, 12 open claims can't be priced."""
    folder = str(tmp_path_factory.mktemp("claims"))
    lab = wide_table(spark, 400)
    lab = lab.unionByName(lab.where("id <= 20")).withColumn("cont3", F.when(~F.col("id").between(31, 45), F.col("cont3")))
    sco = wide_table(spark, 120, with_loss=False, seed=7).withColumn("cont9", F.when(F.col("id") % 10 > 0, F.col("cont9")))
    lab.repartition(3).write.parquet(f"{folder}/claims_labeled.parquet")
    sco.write.parquet(f"{folder}/claims_scoring.parquet")
    roles = ColumnRoles.from_columns(lab.columns, excluded=EXCLUDED)
    role_table(spark, roles, lab.columns).write.parquet(f"{folder}/column_roles.parquet")
    spark.createDataFrame(GRID, GRID_SCHEMA).write.parquet(f"{folder}/tuning_grid.parquet")
    return folder


def check_metrics(rows, usable=405):
    assert {(r.model, r.split) for r in rows} == {(m, s) for m in ("linear", "gbt") for s in ("train", "validation")}
    for r in rows:
        assert math.isclose(r.rmse ** 2, r.mse) and r.mae <= r.rmse
    assert all(sum(r.rows for r in rows if r.model == m) == usable for m in ("linear", "gbt"))


def test_bias_by_category_equals_pandas(spark, claims):
    found = claims_analysis.segment_bias(spark, claims).toPandas()
    assert found.column_name.nunique() == 116
    sums = found.assign(b=found.bias * found["rows"]).groupby(["model", "column_name"])[["rows", "b"]].sum()
    assert sums["rows"].nunique() == 1 and np.allclose(sums.b, sums.groupby("model").b.transform("first"))
    rows = pd.DataFrame({"c": ["x", "x", None, " x"], "loss": [1.0, 3.0, 5.0, 7.0], "p": [2.0, 2.0, 9.0, 7.0]})
    small = claims_analysis.bias_by_category(spark.createDataFrame(rows.astype(object).where(rows.notna(), None), "c string, loss double, p double"),
                                             ["c"], "loss", ["p"])
    assert {(r.value, r.rows, r.mean_loss, r.bias) for r in small.collect()} == {("x", 2, 2.0, 0.0), (None, 1, 5.0, 4.0), (" x", 1, 7.0, 0.0)}


def test_own_losses_never_show_in_encoded_values(spark):
    rows = [(1, "a", 10.1), (1, "a", 1e15), (2, "a", 0.2), (3, "b", 5.0), (4, None, 7.0), (5, None, None), (6, "a", float("nan")), (1, "c", 3.3)]
    schema = "id long, c string, loss double"
    scoring = spark.createDataFrame([(2, "a"), (9, None), (9, "new")], "id long, c string")

    def encode(data):
        found = other_row_means(spark.createDataFrame(data, schema), scoring, ["c"], "id", "loss").collect()
        return sorted(((r.source, r.id, r.other_rows, r.encoded) for r in found), key=str)

    known = [(i, c, y) for i, c, y in rows if y is not None and y == y]
    expected = []
    for source, data in (("labeled", rows), ("scoring", [(2, "a"), (9, None), (9, "new")])):
        for i, c, *_ in data:
            same = [y for j, d, y in known if j != i and d == c]
            expected.append((source, i, len(same), np.mean(same or [y for j, _, y in known if j != i])))
    found = encode(rows)
    assert [f[:3] for f in found] == [e[:3] for e in sorted(expected, key=str)]
    assert np.allclose(sorted(f[3] for f in found), sorted(e[3] for e in expected))
    changed = encode([(i, c, y * 7.7 if i == 1 else y) for i, c, y in rows[:-2] + rows[-2:] if y is not None] + [rows[5]])
    assert [f for f in found if f[1] == 1] == [f for f in changed if f[1] == 1]


def test_correlations_equal_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 4))
    data = pd.DataFrame({"a": 1e9 + x[:, 0], "b": x[:, 0] + x[:, 1], "c": x[:, 2], "same": 0.1, "none": np.nan})
    data.loc[::7, "a"], data.loc[::5, "c"] = np.nan, np.nan
    found = associations.correlations(spark.createDataFrame(data).repartition(6), list(data.columns)).collect()
    assert len(found) == 10
    for r in found:
        both = data[[r.column_a, r.column_b]].dropna()
        assert r.rows == len(both)
        if {"same", "none"} & {r.column_a, r.column_b}:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(both.T)[0, 1], abs=1e-7)


@pytest.mark.parametrize("name,query,keys", [
    ("numeric_correlations", claims_analysis.NUMERIC_CORRELATIONS_SQL, ["column_a", "column_b"]),
    ("loss_by_category", claims_analysis.LOSS_BY_CATEGORY_SQL, ["column_name", "value"]),
    ("high_cardinality_encode", claims_analysis.HIGH_CARDINALITY_ENCODE_SQL, ["source", "id", "column_name", "other_rows", "encoded"])])
def test_analyses_match_sql(spark, data_root, name, query, keys):
    for folder in ("sf0.001", "odd"):
        assert_close(getattr(claims_analysis, name)(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), query, keys)


def test_encoded_table_has_all_columns(spark, claims, tmp_path):
    lab = spark.read.parquet(f"{claims}/claims_labeled.parquet")
    long = claims_tables.category_encode(spark, claims, out_dir=f"{tmp_path}/encoded")
    wide = spark.read.parquet(f"{tmp_path}/encoded")
    assert wide.columns == lab.columns + [f"idx_cat{i}" for i in range(1, 117)]
    assert wide.select(lab.columns).exceptAll(lab).isEmpty() and wide.count() == lab.count() and long.count() == 116 * lab.count()
    pairs = wide.groupBy("cat7", "idx_cat7").count().orderBy("idx_cat7").collect()
    assert [r.idx_cat7 for r in pairs] == list(range(len(pairs)))


def test_vectors_hold_the_features_in_order(spark, claims):
    roles = claims_tables.load(spark, claims)[2]
    dictionary = {(r.column_name, r.value): r.idx for r in claims_tables.category_dictionary(spark, claims).collect()}
    rows = {r.id: r for r in wide_table(spark, 400).collect()}
    found = claims_models.assemble_features(spark, claims).collect()
    assert len(found) == 405
    for r in found[:40]:
        raw = rows[r.id]
        assert r.features == [float(dictionary[c, raw[c]]) for c in roles.categorical_features] + [raw[c] for c in roles.continuous_features]


def test_tuning_reports(spark, claims, tmp_path):
    folds = claims_models.cv_fold_metrics(spark, claims).toPandas()
    assert len(folds) == 40 and (folds.groupby("grid_id").heldout_rows.sum() == 405).all()
    linear = claims_models.cross_validate(spark, claims).toPandas().set_index("grid_id")
    own = folds[folds.grid_id <= 2].groupby("grid_id").rmse
    assert np.allclose(linear.avg_rmse.sort_index(), own.mean()) and np.allclose(linear.std_rmse.sort_index(), own.std(ddof=0))
    best = claims_models.best_model(spark, claims, str(tmp_path)).toPandas()
    mean = folds.groupby("grid_id").rmse.mean()
    assert set(best.grid_id) == {mean[[1, 2]].idxmin(), mean[[3, 4]].idxmin()}


def test_importances_prices_and_counts(spark, claims):
    importance = claims_models.feature_importance(spark, claims).orderBy("rank").collect()
    assert {r.feature_name for r in importance[:2]} == {"cont1", "idx_cat1"} and len(importance) == 125
    prices = claims_models.batch_score(spark, claims).toPandas().set_index("id").loss
    truth = wide_table(spark, 120).toPandas().set_index("id").loss
    assert prices.isna().sum() == 12 and np.corrcoef(prices.dropna(), truth[prices.dropna().index])[0, 1] > 0.9
    counts = {r.name: r.rows for r in claims_tables.row_counts(spark, claims).collect()}
    assert counts["labeled"] == 420 and counts["removed"] == 15 and counts["scoring"] == 120 and counts["train"] + counts["validation"] == 405


def test_associations_equal_pandas(spark):
    rng = np.random.default_rng(9)
    a = rng.integers(0, 4, 600)
    data = pd.DataFrame({"a": a, "copy": a + 10, "b": np.where(rng.random(600) < 0.6, a, rng.integers(0, 3, 600)), "free": rng.integers(0, 9, 600),
                         "one": 1, "none": None}).astype(object)
    data = data.where(data.isna(), data.astype(str))
    data.loc[::6, "b"], data.loc[::11, "free"] = None, None
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in data)).repartition(5)
    found = associations.category_associations(df, list(data.columns)).collect()
    assert len(found) == 15
    for r in found:
        both = data[[r.column_a, r.column_b]].dropna()
        assert r.rows == len(both)
        table = pd.crosstab(both[r.column_a], both[r.column_b]).to_numpy() if len(both) else np.zeros((0, 0))
        if min(table.shape) < 2:
            assert r.association is None
        else:
            expected = np.outer(table.sum(1), table.sum(0)) / table.sum()
            v = (((table - expected) ** 2 / expected).sum() / (table.sum() * (min(table.shape) - 1))) ** 0.5
            assert r.association == pytest.approx(v)


def test_reasons_are_the_largest_contributions(spark, claims):
    found = claims_analysis.price_reasons(spark, claims).toPandas().sort_values(["id", "rank"])
    every = claims_analysis.price_reasons(spark, claims, reasons=125).toPandas()
    labels = claims_models.assemble_features(spark, claims).select("id").join(wide_table(spark, 400).select("id", "loss"), "id").toPandas().loss
    sums = every.groupby("id").agg(moved=("contribution", "sum"), loss=("loss", "first"))
    assert len(sums) == 108 and np.allclose(sums.moved, sums.loss - labels.mean(), atol=1e-3)
    assert (found.groupby("id")["rank"].apply(list).map(lambda r: r == [1, 2, 3, 4, 5])).all()
    top = every.assign(size=every.contribution.abs()).groupby("id")["size"].max()
    assert np.allclose(found[found["rank"] == 1].contribution.abs(), top)
    raw = {r.id: r for r in wide_table(spark, 120).collect()}
    assert all(r.category == (raw[r.id][r.feature_name[4:]] if r.feature_name.startswith("idx_") else None) for r in found.itertuples())
