"""Model jobs over the claim tables: fitting, tuning, evaluating and scoring.

All jobs share one preparation (``prepare``): the dictionary over both tables,
one multi-column indexer, and the persisted narrow design table of clean
labeled rows with their split and fold. Fitted pipelines (indexer, assembler,
regressor) score open claims in one narrow pass; rows that cannot be priced get
a null prediction rather than disappearing.
"""

from __future__ import annotations

import hashlib
import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tabreg.functions.metrics import METRIC_COLUMNS, regression_metrics
from tabreg.functions.wide import double_columns, usable
from tabreg.operators import dictionary as dic
from tabreg.operators import models as M
from tabreg.operators import persistence
from tabreg.operators.prepare import LABEL, split_column
from tabreg.plans.claims_tables import load
from tabreg.roles import ColumnRoles
from tabreg.sources import csv
from tabreg.sources.tables import read_table, run_dir, shared_dir

log = logging.getLogger(__name__)
FOLDS = 10


@dataclass
class Prepared:
    labeled: DataFrame
    scoring: DataFrame
    roles: ColumnRoles
    encoding: M.Encoding
    design: DataFrame

    def release(self) -> None:
        self.design.unpersist()


def _input_fingerprint(spark: SparkSession, base_dir: str) -> tuple:
    """(name, size, modification time) of the claim table files: a change to the
    inputs changes the fingerprint."""
    out = []
    for table in ("claims_labeled", "claims_scoring"):
        hpath = spark._jvm.org.apache.hadoop.fs.Path(f"{base_dir}/{table}.parquet")
        fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listFiles(hpath, True)
        while files.hasNext():
            st = files.next()
            out.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def table_version(spark: SparkSession, base_dir: str) -> str:
    """A text that changes with the claim tables' files."""
    return json.dumps(_input_fingerprint(spark, base_dir))


_ENCODINGS: dict = {}


def prepare(spark: SparkSession, base_dir: str, labeled_only_dictionary: bool = False) -> Prepared:
    """Dictionary, indexer and persisted design table for the model jobs.

    With ``labeled_only_dictionary`` the dictionary counts only the train rows of
    the clean labeled claims; unseen values and nulls take the extra index. The
    fitted encoding is kept per session and input fingerprint, so later jobs of
    the session over unchanged tables reuse it."""
    lab, sco, roles = load(spark, base_dir)
    cats = roles.categorical_features
    key = (spark.sparkContext.applicationId, _input_fingerprint(spark, base_dir), tuple(cats),
           labeled_only_dictionary)
    encoding = _ENCODINGS.get(key)
    if encoding is None:
        if labeled_only_dictionary:
            train_rows = lab.where(M.clean_condition(lab, roles)).where(split_column(roles.key) == "train")
            dictionary = dic.category_dictionary([train_rows], cats)
        else:
            dictionary = dic.category_dictionary([lab, sco], cats)
        encoding = M.make_encoding(roles, dictionary, complete=not labeled_only_dictionary)
        _ENCODINGS[key] = encoding
    return prepare_tables(lab, sco, roles, encoding)


def prepare_tables(lab: DataFrame, sco: DataFrame, roles: ColumnRoles, encoding: M.Encoding | None = None) -> Prepared:
    """The same for any labeled and scoring table. Without an ``encoding``, the dictionary of both
    tables gives one."""
    if encoding is None:
        dictionary = dic.category_dictionary([lab, sco], roles.categorical_features)
        encoding = M.make_encoding(roles, dictionary, complete=True)
    return Prepared(lab, sco, roles, encoding, M.design_table(lab, roles, encoding, folds=FOLDS))


def _train(p: Prepared) -> DataFrame:
    return p.design.where(F.col("split") == "train")


def fit_default(p: Prepared, model: str, rows: DataFrame | None = None):
    point = M.default_point(model)
    return M.fit_point(point, p.design if rows is None else rows, p.encoding)


def pipeline(p: Prepared, fitted) -> PipelineModel:
    return M.scoring_pipeline(p.encoding, fitted)


def score(p: Prepared, model: PipelineModel, strict: bool = True, rows: DataFrame | None = None) -> DataFrame:
    """(key, loss) for every scoring row; a row that cannot be scored gets null."""
    scored = M.predict(model, p.scoring if rows is None else rows, p.roles, strict=strict, output="loss")
    return scored.select(p.roles.key, "loss")


def split_metrics(p: Prepared, fitted, model_name: str | None = None) -> DataFrame:
    """Metrics per split of a fitted regressor on the design table."""
    pred = fitted.transform(p.design)
    m = regression_metrics(pred, LABEL, "prediction", by=["split"])
    cols = (["model"] if model_name else []) + ["split"] + METRIC_COLUMNS
    return (m.withColumn("model", F.lit(model_name)) if model_name else m).select(*cols)


# Queries on fitted features ---------------------------------------------------------------

def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    return p.design.select(p.roles.key, vector_to_array("features").alias("features"))


def fold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold of every clean labeled row, from the hash of its id and the seed."""
    from tabreg.operators.prepare import clean_condition, fold_column

    lab, _, roles = load(spark, base_dir)
    return lab.where(clean_condition(lab, roles)).select(roles.key, fold_column(roles.key, M.SEED, FOLDS).alias("fold"))


def feature_vector_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write (id, features) of every scorable open claim and read the table back."""
    p = prepare(spark, base_dir)
    ok = usable(p.roles.features, double_columns(p.scoring))
    rows = p.encoding.transform(p.scoring.where(ok))
    target = out_dir or f"{run_dir(spark, 'feature_vector_export')}/features"
    rows.select(p.roles.key, vector_to_array("features").alias("features")).write.parquet(target)
    p.release()
    return spark.read.parquet(target)


# Fits -----------------------------------------------------------------------------------------

def linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the default elastic net on all clean labeled rows."""
    p = prepare(spark, base_dir)
    fitted = fit_default(p, "linear")
    names = p.roles.encoded_features
    rows = [(n, float(c)) for n, c in zip(names, fitted.coefficients.toArray())]
    rows.append(("(intercept)", float(fitted.intercept)))
    p.release()
    return spark.createDataFrame(rows, "feature_name string, coefficient double")


def gbt_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    fitted = fit_default(p, "gbt")
    return fitted.transform(p.design).select(p.roles.key, "prediction")


def importance_table(spark: SparkSession, p: Prepared, fitted) -> DataFrame:
    """(feature_name, importance, rank): names attached in fitted feature order,
    then ranked by descending importance, ties by name."""
    imp = fitted.featureImportances.toArray()
    rows = [(n, float(v)) for n, v in zip(p.roles.encoded_features, imp)]
    df = spark.createDataFrame(rows, "feature_name string, importance double")
    # One row per feature: the ordering window runs over a feature-sized table.
    w = Window.orderBy(F.col("importance").desc(), F.col("feature_name"))
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    out = importance_table(spark, p, fit_default(p, "gbt"))
    p.release()
    return out


def top_feature_importances(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    imp = feature_importance(spark, base_dir)
    # At most k rows reach this window.
    w = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (imp.where(F.col("rank") <= k)
            .select("rank", "feature_name", "importance", F.sum("importance").over(w).alias("cumulative")))


def batch_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted loss of every open claim under the default linear model. The pass that scores
    them also counts those without a price, as the observed metric ``open_claims``."""
    p = prepare(spark, base_dir)
    model = pipeline(p, fit_default(p, "linear"))
    return score(p, model).observe("open_claims", F.count_if(F.col("loss").isNull()).alias("without_price"))


def model_reload_check(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    model = pipeline(p, fit_default(p, "linear"))
    path = f"{run_dir(spark, 'model_reload_check')}/model"
    model.write().save(path)
    again = PipelineModel.load(path)
    key = p.roles.key
    # Both predictions are taken in one pass over the same rows.
    first = M.predict(model, p.scoring, p.roles, output="before").select(*p.scoring.columns, "before")
    both = M.predict(again, first, p.roles, output="after")
    return both.select(key, "before", "after",
                       ((F.col("before").isNull() & F.col("after").isNull())
                        | (F.col("before") == F.col("after"))).alias("same"))


# Tuning ---------------------------------------------------------------------------------------

_FOLD_RESULTS: dict = {}


def _cv(spark: SparkSession, base_dir: str, kind: str | None) -> tuple[Prepared, list, DataFrame]:
    """Fold metrics of the tuning grid points of ``kind`` (all kinds when None).

    Fold results are kept per session, grid point and input fingerprint, so the
    tuning reports of one session fit every (point, fold) pair once."""
    p = prepare(spark, base_dir)
    points = M.grid_points(read_table(spark, base_dir, "tuning_grid"), kind)
    prefix = (spark.sparkContext.applicationId, _input_fingerprint(spark, base_dir), FOLDS)
    def key(q: M.GridPoint) -> tuple:
        return prefix, q.grid_id, q.model, tuple(sorted(q.params.items()))

    missing = [q for q in points if key(q) not in _FOLD_RESULTS]
    if missing:
        fresh = M.cross_validation_folds(spark, p.design, missing, FOLDS, p.encoding).collect()
        for q in missing:
            _FOLD_RESULTS[key(q)] = [tuple(r) for r in fresh if r["grid_id"] == q.grid_id]
    rows = [r for q in points for r in _FOLD_RESULTS[key(q)]]
    fm = spark.createDataFrame(rows, "grid_id bigint, fold int, train_rows bigint, heldout_rows bigint, rmse double")
    return p, points, fm


def cross_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, fm = _cv(spark, base_dir, "linear")
    return M.cv_summary(fm)


def cv_fold_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return _cv(spark, base_dir, None)[2]


def grid_search_gbt(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, fm = _cv(spark, base_dir, "gbt")
    s = M.cv_summary(fm)
    # One row per grid point: a parameter grid is small.
    w = Window.orderBy("avg_rmse", "grid_id")
    return s.select("grid_id", "avg_rmse", F.row_number().over(w).cast("int").alias("rank"))


def best_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Winning grid point per model kind with its parameters; the winner is refitted
    on all clean rows and saved with a manifest, for later use."""
    out = out_dir or run_dir(spark, "best_model")
    p, points, fm = _cv(spark, base_dir, None)
    summary = M.cv_summary(fm).collect()
    rows = []
    for kind in ("linear", "gbt"):
        kind_points = [q for q in points if q.model == kind]
        if not kind_points:
            continue
        best = M.choose_best(kind_points, summary)
        persistence.fit_or_load(spark, f"{out}/{kind}", dict(best.params, model=kind), p.roles.encoded_features,
                                table_version(spark, base_dir),
                                lambda: pipeline(p, M.fit_point(best, p.design, p.encoding)))
        rows += [(kind, best.grid_id, k, float(v)) for k, v in best.params.items()]
    p.release()
    return spark.createDataFrame(rows, "model string, grid_id bigint, param string, value double")


# Whole jobs -----------------------------------------------------------------------------------

def write_prices(prices: DataFrame, path: str) -> tuple[int, int]:
    """Write ``prices`` (key, loss) as header CSV; the number of rows with and without a price."""
    seen = Observation()
    csv.write_csv(prices.observe(seen, F.count("loss").alias("priced"), F.count_if(F.col("loss").isNull()).alias("unpriced")), path)
    if seen.get["unpriced"]:
        log.warning("%s open claims have no price, as a feature is null, NaN or unknown", seen.get["unpriced"])
    return seen.get["priced"], seen.get["unpriced"]


def run_model_job(spark: SparkSession, p: Prepared, kind: str, out_dir: str, strict: bool = True,
                  folds: int = FOLDS, points: list[M.GridPoint] | None = None) -> DataFrame:
    """Cross-validate ``points`` (by default the one with default settings) on the train rows, refit
    the best there, evaluate it and score the open claims. Writes predictions as header CSV, the
    fitted pipeline, the chosen parameters, the folds' errors and (trees) importances."""
    best, fitted, fm = M.tune(spark, _train(p), points or [M.default_point(kind)], folds, p.encoding)
    model = pipeline(p, fitted)
    model.write().save(f"{out_dir}/{kind}/model")
    write_prices(score(p, model, strict=strict), f"{out_dir}/{kind}/predictions")
    spark.createDataFrame([(kind, best.grid_id, k, float(v)) for k, v in best.params.items()],
                          "model string, grid_id bigint, param string, value double") \
        .write.parquet(f"{out_dir}/{kind}/chosen_parameters")
    if fm is not None:
        fm.write.parquet(f"{out_dir}/{kind}/cv_fold_metrics")
    if kind == "gbt":
        importance_table(spark, p, fitted).write.parquet(f"{out_dir}/{kind}/importances")
    metrics = split_metrics(p, fitted, kind)
    metrics.write.parquet(f"{out_dir}/{kind}/metrics")
    return spark.read.parquet(f"{out_dir}/{kind}/metrics")


def _cleaning_report(p: Prepared, out_dir: str) -> None:
    from tabreg.operators.prepare import drop_report

    report = drop_report(p.labeled, p.roles)
    report.write.parquet(f"{out_dir}/dropped_rows")
    log.info("unusable labeled rows dropped: %s", report.first()["rows_removed"])


def claims_train_and_score(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job: both models, four metric rows (model x split)."""
    out = out_dir or run_dir(spark, "claims_train_and_score")
    p = prepare(spark, base_dir)
    _cleaning_report(p, out)
    parts = [run_model_job(spark, p, kind, out) for kind in ("linear", "gbt")]
    p.release()
    return parts[0].unionByName(parts[1])


def claims_linear_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "claims_linear_job")
    p = prepare(spark, base_dir)
    _cleaning_report(p, out)
    res = run_model_job(spark, p, "linear", out).drop("model")
    p.release()
    return res


def claims_gbt_job(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "claims_gbt_job")
    p = prepare(spark, base_dir)
    _cleaning_report(p, out)
    res = run_model_job(spark, p, "gbt", out).drop("model")
    p.release()
    return res


def claims_fit_without_cv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both models fitted once on train with the default settings."""
    out = out_dir or run_dir(spark, "claims_fit_without_cv")
    p = prepare(spark, base_dir)
    parts = []
    for kind in ("linear", "gbt"):
        parts.append(run_model_job(spark, p, kind, out, folds=1))
    p.release()
    return parts[0].unionByName(parts[1])


def claims_job_labeled_dictionary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job with dictionaries from train rows only; unseen and null
    categories take the extra level and still get a prediction."""
    from tabreg.operators.quality import unseen_values

    out = out_dir or run_dir(spark, "claims_job_labeled_dictionary")
    p = prepare(spark, base_dir, labeled_only_dictionary=True)
    cats = p.roles.categorical_features
    train_rows = p.labeled.where(M.clean_condition(p.labeled, p.roles) & (split_column(p.roles.key) == "train"))
    unseen_values(train_rows, p.scoring, cats).write.parquet(f"{out}/unseen_scoring_values")
    parts = [run_model_job(spark, p, kind, out, strict=False) for kind in ("linear", "gbt")]
    p.release()
    return parts[0].unionByName(parts[1])


def _job_models(spark: SparkSession, p: Prepared) -> dict[str, PipelineModel]:
    """Both models as the whole job fits them: the one-point grids choose their
    only point, so the cross-validated refit on train is the direct fit on train."""
    return {kind: pipeline(p, fit_default(p, kind, _train(p))) for kind in ("linear", "gbt")}


def prediction_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    parts = []
    for kind, model in _job_models(spark, p).items():
        s = score(p, model).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(F.col("loss").isNull()).alias("null_predictions"),
            F.min("loss").alias("min_loss"), F.max("loss").alias("max_loss"), F.avg("loss").alias("mean_loss"))
        parts.append(s.select(F.lit(kind).alias("model"), "*"))
    return parts[0].unionByName(parts[1])


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    parts = []
    for kind in ("linear", "gbt"):
        fitted = fit_default(p, kind, _train(p))
        m = regression_metrics(fitted.transform(p.design.where(F.col("split") == "validation")),
                               LABEL, "prediction")
        parts.append(m.select(F.lit(kind).alias("model"), F.col("rows").alias("validation_rows"),
                              "rmse", "mae", "r2"))
    both = parts[0].unionByName(parts[1])
    # Two rows: the better model is the lower rmse, ties to the linear one.
    w = Window.orderBy("rmse", F.when(F.col("model") == "linear", 0).otherwise(1))
    return both.withColumn("is_best", F.row_number().over(w) == 1)


def prediction_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    p = prepare(spark, base_dir)
    fitted = fit_default(p, "linear", _train(p))
    val = fitted.transform(p.design.where(F.col("split") == "validation"))
    return val.select(p.roles.key, F.col(LABEL).alias("loss"), "prediction",
                      (F.col(LABEL) - F.col("prediction")).alias("residual"))


def top_residuals(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k worst-priced validation claims under the boosted trees (a top-k report)."""
    p = prepare(spark, base_dir)
    fitted = fit_default(p, "gbt", _train(p))
    val = fitted.transform(p.design.where(F.col("split") == "validation")).select(
        p.roles.key, F.col(LABEL).alias("loss"), "prediction",
        F.abs(F.col(LABEL) - F.col("prediction")).alias("abs_residual"))
    top = val.orderBy(F.col("abs_residual").desc(), p.roles.key, "prediction").limit(k)
    # The window ranks the k rows kept by the distributed top-k.
    w = Window.orderBy(F.col("abs_residual").desc(), p.roles.key, "prediction")
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def regression_metrics_query(spark: SparkSession, base_dir: str, swapped: bool = False) -> DataFrame:
    """Metrics of a fixed stand-in price (3000 + 4000 * cont2) per split, where the
    validation split is every claim whose id is a multiple of 4."""
    lab, _, roles = load(spark, base_dir)
    rows = lab.where(F.col(roles.label).isNotNull() & F.col("cont2").isNotNull()).select(
        F.col(roles.label).alias("y"), (F.lit(3000.0) + F.lit(4000.0) * F.col("cont2")).alias("p"),
        F.when(F.col(roles.key) % 4 == 0, "validation").otherwise("train").alias("split"))
    return regression_metrics(rows, "y", "p", by=["split"], swapped=swapped).select("split", *METRIC_COLUMNS)


def regression_metrics_swapped(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression_metrics_query(spark, base_dir, swapped=True)


def reference_metric_parity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five figures a job logs when it hands its evaluator label and prediction
    in each other's places, for each model and split: mse, rmse and mae as usual,
    r2 against the spread of the predictions and explained variance of the labels
    around the mean prediction."""
    p = prepare(spark, base_dir)
    parts = []
    for kind, model in _job_models(spark, p).items():
        fitted = model.stages[-1]
        pred = fitted.transform(p.design)
        m = regression_metrics(pred, LABEL, "prediction", by=["split"], swapped=True)
        parts.append(m.select(F.lit(kind).alias("model"), "split", "rows", "explained_variance", "r2",
                              "mse", "mae", "rmse"))
    return parts[0].unionByName(parts[1])


def gbt_deep_tree_structure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every node of the default boosted trees fitted on train: tree, its weight,
    node id, split feature (by name), threshold or left categories, prediction,
    gain and impurity. Read from the saved model's node table."""
    p = prepare(spark, base_dir)
    fitted = fit_default(p, "gbt", _train(p))
    path = f"{run_dir(spark, 'gbt_deep_tree_structure')}/gbt"
    fitted.write().save(path)
    nodes = spark.read.parquet(f"{path}/data")
    weights = spark.createDataFrame([(i, float(w)) for i, w in enumerate(fitted.treeWeights)],
                                    "treeID int, tree_weight double")
    names = spark.createDataFrame(list(enumerate(p.roles.encoded_features)), "featureIndex int, feature_name string")
    n = nodes.select("treeID", F.col("nodeData.*"))
    split = n.select("treeID", "id", "prediction", "impurity", "gain", "leftChild", "rightChild",
                     F.col("split.featureIndex").alias("featureIndex"),
                     F.col("split.leftCategoriesOrThreshold").alias("lct"),
                     F.col("split.numCategories").alias("numCategories"))
    out = (split.join(F.broadcast(weights), "treeID").join(F.broadcast(names), "featureIndex", "left")
           .select(F.col("treeID").alias("tree"), "tree_weight", F.col("id").alias("node_id"),
                   (F.col("leftChild") < 0).alias("is_leaf"),
                   F.when(F.col("leftChild") >= 0, F.col("feature_name")).alias("feature_name"),
                   F.when((F.col("leftChild") >= 0) & (F.col("numCategories") < 0), F.col("lct")[0])
                   .alias("threshold"),
                   F.when((F.col("leftChild") >= 0) & (F.col("numCategories") >= 0), F.col("lct"))
                   .alias("left_categories"),
                   F.col("leftChild").alias("left_child"), F.col("rightChild").alias("right_child"),
                   "prediction", "gain", "impurity"))
    return out


# Persistence ---------------------------------------------------------------------------------

def _settings(kind: str) -> dict:
    return dict(M.LINEAR_DEFAULTS if kind == "linear" else M.GBT_DEFAULTS, model=kind, seed=M.SEED)


def fit_or_load_model(spark: SparkSession, base_dir: str, path: str, kind: str, data_version: str,
                      split: str | None = None) -> tuple[PipelineModel, bool]:
    """The saved model if its manifest matches, else one fitted on all clean labeled rows or on
    those of ``split``. Nothing is encoded or fitted before the manifest is read."""
    def fit() -> PipelineModel:
        p = prepare(spark, base_dir)
        model = pipeline(p, fit_default(p, kind, p.design if split is None else p.design.where(F.col("split") == split)))
        p.release()
        return model

    roles = load(spark, base_dir)[2]
    return persistence.fit_or_load(spark, path, _settings(kind), roles.encoded_features, data_version, fit)


def fit_or_load(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Predictions on the clean labeled rows of a model that is fitted once and
    reused on the next call (the second call here loads it)."""
    lab, _, roles = load(spark, base_dir)
    path, version = model_path or f"{run_dir(spark, 'fit_or_load')}/linear", table_version(spark, base_dir)
    fit_or_load_model(spark, base_dir, path, "linear", version)
    model, loaded = fit_or_load_model(spark, base_dir, path, "linear", version)
    if not loaded:
        raise RuntimeError("a matching saved model was not reused")
    return M.predict(model, lab.where(M.clean_condition(lab, roles)), roles).select(roles.key, "prediction")


def claims_model_refresh(spark: SparkSession, base_dir: str, model_path: str | None = None,
                         data_version: str | None = None, kind: str = "linear") -> DataFrame:
    """Reuse a saved model whose manifest matches data version, settings and
    features; otherwise refit on train, save, write the manifest last. Scores open
    claims. The default data version is the fingerprint of the input files, and
    the default model folder is fixed per model kind under the shared folder, so a
    second run over unchanged tables loads instead of fitting."""
    _, sco, roles = load(spark, base_dir)
    tag = hashlib.sha256(base_dir.encode()).hexdigest()[:16]
    path = model_path or f"{shared_dir(spark)}/claims_model_refresh/{kind}-{tag}"
    model, _ = fit_or_load_model(spark, base_dir, path, kind, data_version or table_version(spark, base_dir), "train")
    return M.predict(model, sco, roles, strict=True, output="loss").select(roles.key, "loss")


def claims_prediction_export(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                             single_file: bool = False) -> DataFrame:
    """Write each model's predicted loss per open claim as header CSV ('id,loss'), to the new
    folders ``linear`` and ``gbt``, and read the linear model's back."""
    p = prepare(spark, base_dir)
    out = out_dir or run_dir(spark, "claims_prediction_export")
    for kind, model in _job_models(spark, p).items():
        preds = score(p, model)
        csv.write_csv(preds, f"{out}/{kind}", single_file=single_file)
    return csv.read_csv(spark, f"{out}/linear", preds.schema)


def prediction_table_upsert(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge linear predictions for the open claims into a price table keyed by id."""
    from tabreg.operators.prices import merge_prices, read_prices

    p = prepare(spark, base_dir)
    model = pipeline(p, fit_default(p, "linear", _train(p)))
    table = table_dir or f"{run_dir(spark, 'prediction_table_upsert')}/prices"
    merge_prices(spark, table, score(p, model), p.labeled.select(p.roles.key), p.roles.key)
    return read_prices(spark, table)


def calibration_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted against mean settled loss per decile of prediction on the
    validation rows, for both models fitted on train with the default settings:
    where a model over- or under-prices."""
    from tabreg.functions.metrics import calibration_table

    p = prepare(spark, base_dir)
    val = p.design.where(F.col("split") == "validation")
    parts = []
    for kind in ("linear", "gbt"):
        fitted = fit_default(p, kind, _train(p))
        table = calibration_table(fitted.transform(val), LABEL, "prediction")
        parts.append(table.select(F.lit(kind).alias("model"), "*"))
    return parts[0].unionByName(parts[1])
