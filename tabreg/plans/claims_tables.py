"""Jobs over the claim tables that profile, check and reshape them.

Each job takes a Spark session and the folder holding the Parquet tables
(``claims_labeled``, ``claims_scoring``, ``column_roles``, ``tuning_grid``) and
returns a DataFrame. Jobs that must leave something behind write it inside a
fresh folder under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.functions.wide import double_columns, first_problem, long_values
from tabreg.operators import dictionary as dic
from tabreg.operators import prepare, profile, quality
from tabreg.roles import ColumnRoles, encoded_name, feature_list
from tabreg.sources import csv
from tabreg.sources.tables import declared_schema, read_roles, read_table, run_dir

LABELED, SCORING = "claims_labeled", "claims_scoring"
MAX_TREE_BINS = 32


def load(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, ColumnRoles]:
    return read_table(spark, base_dir, LABELED), read_table(spark, base_dir, SCORING), read_roles(spark, base_dir)


def approx_distinct_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct values per categorical column over both tables."""
    lab, sco, roles = load(spark, base_dir)
    cats = list(roles.categorical)
    both = lab.select(*cats).unionByName(sco.select(*cats))
    return profile.approx_distinct(both, cats).select("column_name", "approx_distinct")


def approx_cont_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return profile.approx_quantiles(lab, list(roles.continuous), [0.25, 0.5, 0.75], accuracy=10000)


def approx_loss_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    return profile.approx_quantiles(lab, [roles.label], probs, accuracy=100000).select("probability", "value")


def dominant_value_share(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return profile.dominant_values(lab, list(roles.categorical))


def unseen_category_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    return quality.unseen_values(lab, sco, list(roles.categorical))


def high_cardinality_check(spark: SparkSession, base_dir: str, max_bins: int = MAX_TREE_BINS) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    cats = list(roles.categorical)
    both = lab.select(*cats).unionByName(sco.select(*cats))
    d = profile.exact_distinct(both, cats)
    names = spark.createDataFrame([(c, c not in roles.excluded) for c in cats],
                                  "column_name string, is_feature boolean")
    return (names.join(d, "column_name", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
                    (F.coalesce("distinct_values", F.lit(0)) > max_bins).alias("too_many"), "is_feature"))


def continuous_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    conts = list(roles.continuous)
    return profile.continuous_profile(lab, conts, LABELED).unionByName(
        profile.continuous_profile(sco, conts, SCORING))


def label_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return profile.label_profile(lab, roles.label)


def duplicate_rows_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    return quality.duplicate_summary(lab, roles.key, LABELED).unionByName(
        quality.duplicate_summary(sco, roles.key, SCORING))


def duplicate_id_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return quality.duplicate_keys(lab, roles.key, roles.label)


def dedupe_claims(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each distinct labeled row once, then report per id what was kept."""
    lab, _, roles = load(spark, base_dir)
    target = out_dir or f"{run_dir(spark, 'dedupe_claims')}/claims_deduplicated"
    quality.deduplicate(lab).write.parquet(target)
    written = spark.read.parquet(target)
    return quality.dedupe_report(lab, written, roles.key)


def schema_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    return quality.schema_comparison(spark, lab, sco, roles.label)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, _ = load(spark, base_dir)
    return profile.null_counts(lab, LABELED).unionByName(profile.null_counts(sco, SCORING))


def overlap_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    return quality.overlap_keys(lab, sco, roles.key)


def category_frequencies(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    return profile.paired_value_counts(lab, sco, list(roles.categorical), "labeled_rows", "scoring_rows")


def text_variant_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    cats = list(roles.categorical)
    return profile.text_variants(lab.select(*cats).unionByName(sco.select(*cats)), cats)


def csv_scan(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labeled table as header CSV, read it back with the declared schema
    and profile the read-back table per column."""
    lab, _, roles = load(spark, base_dir)
    target = out_dir or f"{run_dir(spark, 'csv_scan')}/claims_labeled_csv"
    csv.write_csv(lab, target)
    back = csv.read_csv(spark, target, declared_schema(roles, lab.columns))
    # The read-back table stays available to later steps of the session.
    back.persist()
    return column_profile(back)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: position, type name, row count, nulls and exact distinct non-null
    values (doubles compared by value, NaN as one value)."""
    from tabreg.functions.wide import long_values

    spark = df.sparkSession
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    meta = spark.createDataFrame([(c, i + 1, types[c]) for i, c in enumerate(df.columns)],
                                 "column_name string, position int, data_type string")
    counts = profile.per_column_stats(df, df.columns, lambda v: {"nulls": F.count_if(v.isNull()),
                                                                 "rows": F.count(F.lit(1))},
                                      name_col="column_name", cast="string", zero_if_empty=("nulls", "rows"))
    # Doubles are compared through their exact string form; -0.0 and 0.0 count apart.
    distinct = (long_values(df, df.columns, cast="string").where(F.col("value").isNotNull())
                .groupBy("column_name", "value").agg(F.lit(1).alias("_one"))
                .groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return (meta.join(counts, "column_name").join(distinct, "column_name", "left")
            .select("column_name", "position", "data_type", "rows", "nulls",
                    F.coalesce("distinct_values", F.lit(0)).alias("distinct_values")))


def csv_sink(spark: SparkSession, base_dir: str, single_file: bool = False,
             out_dir: str | None = None) -> DataFrame:
    """Write (id, cont1) of the scoring table to a new folder as header CSV and
    read it back with the same schema."""
    _, sco, roles = load(spark, base_dir)
    part = sco.select(roles.key, roles.continuous[0])
    target = out_dir or f"{run_dir(spark, 'csv_sink')}/out"
    csv.write_csv(part, target, single_file=single_file)
    if single_file and len(csv.data_files(spark, target)) != 1:
        raise RuntimeError("single_file output holds more than one data file")
    return csv.read_csv(spark, target, part.schema)


def rename_label(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return prepare.rename_label(lab, roles.label).select(roles.key, prepare.LABEL)


def drop_null_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the usable labeled rows as a table for later steps; report how many went."""
    lab, _, roles = load(spark, base_dir)
    prepare.drop_unusable(lab, roles).write.parquet(out_dir or f"{run_dir(spark, 'drop_null_rows')}/claims_usable")
    return prepare.drop_report(lab, roles)


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feature_list(read_table(spark, base_dir, "column_roles"))


def train_validation_split(spark: SparkSession, base_dir: str, seed: int = 12345,
                           validation: float = 0.25) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return lab.select(roles.key, prepare.split_column(roles.key, seed, validation).alias("split"))


def row_counts(spark: SparkSession, base_dir: str, seed: int = 12345, validation: float = 0.25) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    keep = prepare.clean_condition(lab, roles)
    split = prepare.split_column(roles.key, seed, validation)
    c = lab.agg(F.count(F.lit(1)).alias("labeled"), F.count_if(~keep).alias("removed"),
                F.count_if(keep & (split == "train")).alias("train"),
                F.count_if(keep & (split == "validation")).alias("validation"))
    s = sco.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("scoring").alias("name"), "rows")
    labeled = c.select(F.inline(F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).alias("rows"))
                                          for n in ["labeled", "removed", "train", "validation"]])))
    return labeled.unionByName(s)


def string_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return profile.string_profile(lab, list(roles.categorical))


def claims_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    cats = list(roles.categorical)
    out = []
    for name, df in ((LABELED, lab), (SCORING, sco)):
        out.append(profile.string_profile(df, cats).select(
            F.lit(name).alias("table_name"), "col_name", "max_length", "unique", "is_empty", "is_null"))
    return out[0].unionByName(out[1])


def category_union(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    return quality.category_union(lab, sco, list(roles.categorical))


def category_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, sco, roles = load(spark, base_dir)
    return dic.category_dictionary([lab, sco], list(roles.categorical))


def category_dictionary_labeled_only(spark: SparkSession, base_dir: str) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    return dic.category_dictionary([lab], list(roles.categorical))


def claims_dictionary_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the dictionaries over both tables and store them as a table."""
    lab, sco, roles = load(spark, base_dir)
    target = out_dir or f"{run_dir(spark, 'claims_dictionary_build')}/category_dictionary"
    dic.category_dictionary([lab, sco], list(roles.categorical)).write.parquet(target)
    return spark.read.parquet(target)


def category_encode(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append idx_<column> for every categorical column to every labeled row, write that table, and
    return its indexes in a long layout (id, column_name, idx)."""
    lab, sco, roles = load(spark, base_dir)
    cats = list(roles.categorical)
    indexer = dic.indexer_from_dictionary(dic.category_dictionary([lab, sco], cats), cats)
    target = out_dir or f"{run_dir(spark, 'category_encode')}/claims_encoded"
    indexer.transform(lab).write.parquet(target)
    encoded = spark.read.parquet(target).select(roles.key, *[F.col(encoded_name(c)).alias(c) for c in cats])
    return long_values(encoded, cats, keep=[roles.key]).withColumnRenamed("value", "idx")


def encode_scoring_keep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode open claims with the labeled-only dictionaries; nulls and unseen values
    take one extra index per column and are flagged."""
    lab, sco, roles = load(spark, base_dir)
    cats = list(roles.categorical)
    dictionary = dic.category_dictionary([lab], cats).persist()
    return dic.encode_long(sco, dictionary, cats, roles.key)


def scoring_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Open claims that cannot be scored, with the first reason: a null feature, a
    NaN feature, or a category the labeled dictionary lacks. Written as a table."""
    lab, sco, roles = load(spark, base_dir)
    cats = roles.categorical_features
    dictionary = dic.category_dictionary([lab], cats)
    known = dictionary.select("column_name", "value")
    # Rows that share a key are copies of one claim, so the key tells which rows to flag.
    unseen = (long_values(sco, cats, keep=[roles.key]).where(F.col("value").isNotNull())
              .join(known, ["column_name", "value"], "left_anti").select(roles.key).distinct()
              .withColumn("unseen", F.lit("unseen_category")))
    reason = F.coalesce(first_problem(roles.features, double_columns(sco)), F.col("unseen"))
    flagged = (sco.join(unseen, roles.key, "left").select(roles.key, reason.alias("reason"))
               .where(F.col("reason").isNotNull()))
    target = out_dir or f"{run_dir(spark, 'scoring_quarantine')}/quarantine"
    flagged.write.parquet(target)
    return spark.read.parquet(target)


def check_claim_schema(labeled: DataFrame, scoring: DataFrame, roles: ColumnRoles) -> None:
    """Fail, naming the column, when the target is missing from the labeled table,
    a feature is missing from either table, or the scoring table holds the target."""
    if roles.label not in labeled.columns:
        raise ValueError(f"target column '{roles.label}' is missing from the labeled table")
    if roles.label in scoring.columns:
        raise ValueError(f"scoring table holds the target column '{roles.label}'")
    for name, df in (("labeled", labeled), ("scoring", scoring)):
        missing = [c for c in [roles.key] + roles.features if c not in df.columns]
        if missing:
            raise ValueError(f"{name} table lacks columns {missing}")


def claims_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read both tables with the declared schema, validate them, persist them for
    the later steps and report their sizes."""
    from pyspark import StorageLevel

    roles = read_roles(spark, base_dir)
    raw_lab, raw_sco = read_table(spark, base_dir, LABELED), read_table(spark, base_dir, SCORING)
    check_claim_schema(raw_lab, raw_sco, roles)
    lab = spark.read.schema(declared_schema(roles, raw_lab.columns)).parquet(f"{base_dir}/{LABELED}.parquet")
    sco = spark.read.schema(declared_schema(roles, raw_sco.columns, with_label=False)) \
        .parquet(f"{base_dir}/{SCORING}.parquet")
    parts = []
    for name, df in ((LABELED, lab), (SCORING, sco)):
        df.persist(StorageLevel.MEMORY_AND_DISK)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(roles.key).isNull()).alias("null_ids"))
                     .select(F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns"),
                             "null_ids"))
    return parts[0].unionByName(parts[1])


def claims_prepare_training_set(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                seed: int = 12345, validation: float = 0.25) -> DataFrame:
    """Rename the target to label, drop unusable rows, split by key hash and write
    the train and validation tables; report the size of each set."""
    lab, _, roles = load(spark, base_dir)
    out = out_dir or run_dir(spark, "claims_prepare_training_set")
    renamed = prepare.rename_label(lab, roles.label)
    kept = prepare.drop_unusable(renamed, roles, prepare.LABEL)
    # One pass writes both sets; each lands in its own folder (set_name=train, set_name=validation).
    with_split = kept.withColumn("set_name", prepare.split_column(roles.key, seed, validation))
    with_split.write.partitionBy("set_name").parquet(f"{out}/training_sets")
    written = spark.read.schema(with_split.schema).parquet(f"{out}/training_sets")
    counts = written.agg(*[F.count_if(F.col("set_name") == n).alias(n) for n in ("train", "validation")])
    sizes = counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("set_name"), F.col(n).alias("rows"))
                                             for n in counts.columns])))
    report = prepare.drop_report(lab, roles)
    totals = report.select(F.inline(F.array(
        F.struct(F.lit("all").alias("set_name"), F.col("rows_in").alias("rows")),
        F.struct(F.lit("dropped").alias("set_name"), F.col("rows_removed").alias("rows")))))
    return totals.unionByName(sizes)


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Population stability of every model feature between labeled and open claims:
    categorical features by value, continuous ones by the labeled deciles."""
    from tabreg.operators.drift import drift_report

    lab, sco, roles = load(spark, base_dir)
    return drift_report(lab, sco, roles.categorical_features, roles.continuous_features)
