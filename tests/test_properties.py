"""Properties of splits, dictionaries, encodings, models and outputs."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabreg.functions.ordering import running_position
from tabreg.operators import dictionary as dic
from tabreg.operators import prepare, prices, profile
from tabreg.plans import claims_tables

# Made-up rows: a size seen only when scoring, a constant flag, grades that tie over both
# tables but not in the labeled one, and codes of mixed lengths.
SMALL_COLS = ["colour", "size", "flag", "grade", "code"]
SMALL_SCHEMA = "id bigint, " + ", ".join(f"{c} string" for c in SMALL_COLS) + ", weight double"


@pytest.fixture(scope="module")
def small(spark):
    labeled = [(101, "red", "S", "x", "q", "kk", 0.25, 120.0), (102, "red", "S", "x", "q", "l", 0.5, 80.0),
               (103, "blue", "S", "x", "p", "l", 0.75, 310.0), (104, "red", "S", "x", "q", "mmm", 0.1, 95.5)]
    scoring = [(201, "blue", "L", "x", "p", "l", 0.3), (202, "red", "S", "x", "p", "l", 0.6)]
    return spark.createDataFrame(labeled, SMALL_SCHEMA + ", loss double"), spark.createDataFrame(scoring, SMALL_SCHEMA)


def _dict_of(df):
    return {(r["column_name"], r["value"]): r["idx"] for r in df.collect()}


def test_dictionary_over_both_tables(small):
    found = _dict_of(dic.category_dictionary(list(small), SMALL_COLS))
    assert found == {("colour", "red"): 0, ("colour", "blue"): 1, ("size", "S"): 0, ("size", "L"): 1, ("flag", "x"): 0,
                     ("grade", "p"): 0, ("grade", "q"): 1, ("code", "l"): 0, ("code", "kk"): 1, ("code", "mmm"): 2}


def test_dictionary_of_labeled_rows_alone(small):
    found = _dict_of(dic.category_dictionary([small[0]], SMALL_COLS))
    assert found["grade", "q"] == 0 and found["grade", "p"] == 1 and ("size", "L") not in found


def test_encoding_by_model_and_by_join(small, spark):
    lab, _ = small
    dictionary = dic.category_dictionary(list(small), SMALL_COLS)
    indexer = dic.indexer_from_dictionary(dictionary, SMALL_COLS)
    assert [r["idx_colour"] for r in indexer.transform(lab).orderBy("id").collect()] == [0.0, 0.0, 1.0, 0.0]
    empty = lab.withColumn("blank", F.lit(None).cast("string"))
    joined = dic.encode_long(empty, dictionary, ["colour", "blank"], "id").orderBy("column_name", "id").collect()
    assert [r["idx"] for r in joined] == [0.0] * 4 + [0.0, 0.0, 1.0, 0.0]
    with pytest.raises(ValueError, match="code"):
        dic.indexer_from_dictionary(dictionary, SMALL_COLS, max_levels=2)


def test_extra_index_is_per_column(spark):
    df = spark.createDataFrame([("a", "x"), (None, "y"), ("b", None), ("zz", "q")], "c1 string, c2 string")
    model = dic.indexer_from_labels(spark, [["a", "b"], ["x", "y", "z", "w", "v"]], ["c1", "c2"])
    rows = model.transform(df).collect()
    assert [r["idx_c1"] for r in rows] == [0.0, 2.0, 1.0, 2.0]
    assert [r["idx_c2"] for r in rows] == [0.0, 1.0, 5.0, 5.0]


def test_string_profile_of_small_table(small, spark):
    lab, _ = small
    rows = {r["col_name"]: r for r in profile.string_profile(lab, SMALL_COLS).collect()}
    assert tuple(rows["code"][:4]) == (3, 3, 0, 0)
    assert list(profile.string_profile(lab, SMALL_COLS).columns) == ["max_length", "unique", "is_empty",
                                                                     "is_null", "col_name"]
    empty = profile.string_profile(lab.limit(0), ["colour"]).collect()
    assert tuple(empty[0]) == (None, 0, 0, 0, "colour")


def test_running_position_matches_pandas(spark):
    # Made-up groups with ties and one group far larger than the others.
    data = [("g1", i % 7, f"v{i}") for i in range(400)] + [("g2", i % 3, f"w{i}") for i in range(25)] + \
           [("g3", 5, "only")]
    df = spark.createDataFrame(data, "g string, f int, v string").repartition(5)
    got = running_position(df, ["g"], [F.col("f").desc(), F.col("v").asc()], out="pos", num_partitions=4)
    pdf = pd.DataFrame(data, columns=["g", "f", "v"]).sort_values(["g", "f", "v"], ascending=[True, False, True])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    want = {(r.g, r.v): r.pos for r in pdf.itertuples()}
    assert {(r["g"], r["v"]): r["pos"] for r in got.collect()} == want


def test_split_is_disjoint_complete_and_stable(spark, sf_dir):
    lab = spark.read.parquet(f"{sf_dir}/claims_labeled.parquet")
    a = lab.select("id", prepare.split_column("id").alias("s"))
    b = lab.repartition(7, "cont1").select("id", prepare.split_column("id").alias("s"))
    ra, rb = sorted(map(tuple, a.collect())), sorted(map(tuple, b.collect()))
    assert ra == rb and len(ra) == lab.count()
    per_id = a.groupBy("id").agg(F.countDistinct("s").alias("n")).where("n > 1").count()
    assert per_id == 0
    share = a.where("s = 'validation'").count() / len(ra)
    assert abs(share - 0.25) < 0.03


def test_folds_cover_all_rows(spark, sf_dir):
    lab = spark.read.parquet(f"{sf_dir}/claims_labeled.parquet")
    counts = lab.groupBy(prepare.fold_column("id").alias("f")).count().collect()
    assert sorted(r["f"] for r in counts) == list(range(10))
    total = sum(r["count"] for r in counts)
    assert all(0.06 < r["count"] / total < 0.14 for r in counts)


def test_rename_label_fails_naming_target(spark, small):
    lab, _ = small
    with pytest.raises(ValueError, match="premium"):
        prepare.rename_label(lab, "premium")
    assert prepare.rename_label(lab, "loss").schema["label"].dataType.typeName() == "double"


def test_price_merge_replaces_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "prices")
    first = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id bigint, loss double")
    prices.merge_prices(spark, table, first, spark.createDataFrame([(2,)], "id bigint"))
    second = spark.createDataFrame([(2, 25.0), (2, 25.0), (3, None)], "id bigint, loss double")
    settled = spark.createDataFrame([(3,)], "id bigint")
    prices.merge_prices(spark, table, second, settled)
    once = sorted(map(tuple, prices.read_prices(spark, table).collect()), key=repr)
    prices.merge_prices(spark, table, second, settled)
    twice = sorted(map(tuple, prices.read_prices(spark, table).collect()), key=repr)
    assert once == twice == sorted([(1, 10.0, False), (2, 25.0, False), (3, None, True)], key=repr)


def test_dedupe_is_idempotent(spark, sf_dir, tmp_path):
    out = str(tmp_path / "dedupe")
    report = claims_tables.dedupe_claims(spark, sf_dir, out_dir=out)
    kept = report.agg(F.sum("kept_rows")).first()[0]
    written = spark.read.parquet(out)
    assert kept == written.count()
    assert written.dropDuplicates().count() == written.count()


def test_drift_matches_brute_force(spark):
    import math

    from tabreg.operators.drift import FLOOR, drift_report

    # Made-up tables: one categorical column that shifts, one continuous column with a NaN.
    ref = spark.createDataFrame([("A", 0.1), ("A", 0.2), ("B", 0.3), (None, float("nan")), ("A", 0.5)],
                                "c string, x double")
    new = spark.createDataFrame([("B", 0.1), ("B", 0.9), ("C", 0.95), ("A", None)], "c string, x double")
    got = {r["feature_name"]: r for r in drift_report(ref, new, ["c"], ["x"]).collect()}
    r = {"A": 3 / 5, "B": 1 / 5, "null": 1 / 5, "C": 0.0}
    n = {"A": 1 / 4, "B": 2 / 4, "null": 0.0, "C": 1 / 4}
    want = sum((max(n[k], FLOOR) - max(r[k], FLOOR)) * math.log(max(n[k], FLOOR) / max(r[k], FLOOR)) for k in r)
    assert abs(got["c"]["psi"] - want) < 1e-12 and got["c"]["bins"] == 4
    assert got["x"]["psi"] >= 0 and got["x"]["kind"] == "continuous"
