"""Streaming jobs over the claim tables, each drained and then restarted once from
its checkpoint to show that a restart neither loses nor repeats rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.plans.claims_models import fit_default, pipeline, prepare
from tabreg.plans.claims_tables import LABELED, SCORING, load
from tabreg.sources.tables import run_dir
from tabreg.streaming import claims_streams as S


def _stream(spark: SparkSession, base_dir: str, table: str, schema) -> DataFrame:
    # Written as a pattern, the path may name a single file or a folder that files arrive in.
    return S.read_stream(spark, f"{base_dir.rstrip('/')}/{table}.parque[t]", schema)


def streaming_ingest_quality(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows per outcome after the labeled claims have streamed through validation."""
    lab, _, roles = load(spark, base_dir)
    out = out_dir or run_dir(spark, "streaming_ingest_quality")
    for _ in range(2):
        S.ingest_quality(_stream(spark, base_dir, LABELED, lab.schema), roles, f"{out}/claims", f"{out}/checkpoint")
    routed = spark.read.parquet(f"{out}/claims")
    return routed.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows"))


def streaming_category_counts(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    lab, _, roles = load(spark, base_dir)
    out = out_dir or run_dir(spark, "streaming_category_counts")
    for _ in range(2):
        S.category_counts(_stream(spark, base_dir, LABELED, lab.schema), list(roles.categorical),
                          f"{out}/counts", f"{out}/checkpoint")
    return S.latest_counts(spark, f"{out}/counts")


def claims_scoring_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                          kind: str = "linear") -> DataFrame:
    """Open claims scored as a stream with the job's model (fitted on train)."""
    p = prepare(spark, base_dir)
    from tabreg.plans.claims_models import _train

    model = pipeline(p, fit_default(p, kind, _train(p)))
    out = out_dir or run_dir(spark, "claims_scoring_stream")
    for _ in range(2):
        S.score_stream(_stream(spark, base_dir, SCORING, p.scoring.schema), model, p.roles,
                       f"{out}/predictions", f"{out}/checkpoint")
    p.release()
    return spark.read.parquet(f"{out}/predictions")
