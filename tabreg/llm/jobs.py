"""Corpus jobs: each takes the folder of the tables and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabreg.llm.byte_pairs import encode
from tabreg.llm.language_model import score_by_language_models
from tabreg.llm.licenses import license_notices
from tabreg.llm.mixing import count_tokens, mix_sources
from tabreg.llm.nearest import nearest
from tabreg.llm.packing import pack
from tabreg.llm.personal_data import personal_data
from tabreg.llm.repeated_passages import remove_repeated_passages
from tabreg.llm.shingle_join import near_copy_groups
from tabreg.llm.simhash import compare_with_edits
from tabreg.llm.store import written
from tabreg.llm.toxicity import is_held_out, score_toxicity
from tabreg.llm.vector_codes import codebook_checksum, compress
from tabreg.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text that stood in the corpus before?"""
    return remove_repeated_passages(read_table(spark, folder, "documents"), keep_text=False).drop("kept_text", "spans")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near-copies of each other?"""
    return near_copy_groups(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold personal data?"""
    return personal_data(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which part of which document stands where in the training sequences?"""
    return pack(read_table(spark, folder, "documents"), with_ids=False).drop("ids")


def fingerprint_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and their likeness to an edited text and another one."""
    return compare_with_edits(read_table(spark, folder, "documents"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are used how often, and in what order, so that small sources count more?"""
    docs = read_table(spark, folder, "documents")
    counted = written(docs.select("doc_id", "source", count_tokens(F.coalesce("text", F.lit(""))).alias("n_tokens")),
                      "counted")
    return mix_sources(counted, tokens="n_tokens")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely is each document toxic?"""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How much more does each document read like those labelled as good than like the corpus?
    A fifth of the labels is left out, to test the scores with."""
    labels = read_table(spark, folder, "labels")
    return score_by_language_models(read_table(spark, folder, "documents"),
                                    labels.where("quality = 1").where(~is_held_out("doc_id")).select("doc_id"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Which ten vectors are nearest to each hundredth one?"""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents state a licence, and of which family?"""
    return license_notices(read_table(spark, folder, "documents"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and do its ids give its text back? Checksums of the ids
    and of the decoded text stand for both."""
    both = encode(read_table(spark, folder, "documents"), decoded=True)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each vector in eight bytes, how far is that from it, and which labels lose most?"""
    codes, codebooks = compress(read_table(spark, folder, "embeddings"), by="label")
    codes = written(codes, "vector-codes")
    by_label = codes.groupBy(F.col("group").alias("label")).agg(F.sum("error").alias("label_error"))
    return (codes.join(by_label, F.col("group").eqNullSafe(F.col("label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebook_checksum(codebooks)).alias("codebooks_sha256")))
