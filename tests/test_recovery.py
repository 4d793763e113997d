"""Tables in several files, stopped writes, restarts and the reuse of saved models."""

import pytest
from pyspark.sql import functions as F
from tabreg.operators import prices
from tabreg.plans import claims_models, claims_streaming, claims_tables
from tabreg.streaming import claims_streams


@pytest.fixture(scope="module")
def many_files(spark, data_root, tmp_path_factory):
    """The smallest claim tables, each written as a folder of part files."""
    folder = tmp_path_factory.mktemp("claims")
    for table in ("claims_labeled", "claims_scoring", "column_roles", "tuning_grid"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").repartition(3).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_streams_read_one_file_and_many(spark, data_root, many_files):
    results = []
    for folder in (f"{data_root}/sf0.001", many_files):
        outcomes = claims_streaming.streaming_ingest_quality(spark, folder)
        counts = claims_streaming.streaming_category_counts(spark, folder)
        results.append((sorted(map(tuple, outcomes.collect())), sorted(map(tuple, counts.collect()))))
    assert results[0] == results[1]
    rows = spark.read.parquet(f"{many_files}/claims_labeled.parquet").count()
    assert sum(n for _, n in results[1][0]) == rows


def test_stream_takes_up_new_files(spark, tmp_path):
    source, schema = str(tmp_path / "t.parquet"), "c string"
    for values in (["a", "b"], ["b", None]):
        spark.createDataFrame([(v,) for v in values], schema).write.mode("append").parquet(source)
        claims_streams.category_counts(claims_streams.read_stream(spark, source, schema), ["c"],
                                       f"{tmp_path}/counts", f"{tmp_path}/checkpoint")
    assert {r.value: r.rows for r in claims_streams.latest_counts(spark, f"{tmp_path}/counts").collect()} == {"a": 1, "b": 2}


def test_prices_survive_a_stopped_merge(spark, tmp_path):
    table, settled = str(tmp_path / "prices"), spark.createDataFrame([(2,)], "id bigint")
    prices.merge_prices(spark, table, spark.createDataFrame([(1, 10.0), (2, 20.0)], "id bigint, loss double"), settled)
    broken = spark.range(3, 5).select("id", F.raise_error(F.lit("stopped")).cast("double").alias("loss"))
    with pytest.raises(Exception, match="stopped"):
        prices.merge_prices(spark, table, broken, settled)
    assert {r.id: r.loss for r in prices.read_prices(spark, table).collect()} == {1: 10.0, 2: 20.0}
    prices.merge_prices(spark, table, spark.createDataFrame([(2, 21.0)], "id bigint, loss double"), settled)
    assert {r.id: r.loss for r in prices.read_prices(spark, table).collect()} == {1: 10.0, 2: 21.0}


def test_saved_model_is_reused_before_any_encoding(spark, many_files, tmp_path, monkeypatch):
    first = claims_models.claims_model_refresh(spark, many_files, str(tmp_path / "m"))
    before = sorted(map(tuple, first.collect()), key=repr)

    def unwanted(*args, **kwargs):
        raise AssertionError("a matching model needs no encoding")

    monkeypatch.setattr(claims_models, "prepare", unwanted)
    again = claims_models.claims_model_refresh(spark, many_files, str(tmp_path / "m"))
    assert sorted(map(tuple, again.collect()), key=repr) == before
    with pytest.raises(AssertionError, match="needs no encoding"):
        claims_models.claims_model_refresh(spark, many_files, str(tmp_path / "m"), data_version="later")


def test_usable_rows_and_training_sets_add_up(spark, many_files, tmp_path):
    report = claims_tables.drop_null_rows(spark, many_files, str(tmp_path / "usable")).first()
    assert spark.read.parquet(str(tmp_path / "usable")).count() == report.rows_out == report.rows_in - report.rows_removed
    sizes = {r.set_name: r.rows for r in claims_tables.claims_prepare_training_set(spark, many_files).collect()}
    assert sizes["train"] + sizes["validation"] == report.rows_out == sizes["all"] - sizes["dropped"]


def test_training_sets_without_usable_rows_count_zero(spark, many_files, tmp_path):
    for table in ("claims_labeled", "claims_scoring", "column_roles"):
        rows = spark.read.parquet(f"{many_files}/{table}.parquet")
        (rows.withColumn("loss", F.lit(None).cast("double")) if table == "claims_labeled" else rows).write.parquet(
            f"{tmp_path}/{table}.parquet")
    sizes = {r.set_name: r.rows for r in claims_tables.claims_prepare_training_set(spark, str(tmp_path)).collect()}
    assert sizes["train"] == sizes["validation"] == 0 and sizes["all"] == sizes["dropped"] > 0
