"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes all of ``docs``; the tables in ``sf_dir``
only supply labelled training data for the two classifiers. Every stage except the last preserves
its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from adtally.llm import language, packing, plans, quality, secret_scan
from adtally.llm.frames import unique_column_name
from adtally.llm.jaccard import JaccardJoin
from adtally.llm.tables import read_table
from adtally.sinks.scratch import materialize
from adtally.sources.tables import on_all_cores


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are null, contain no letters, or match none of the labelled languages."""
    return language.filter_identified(docs, plans.fit_language_model(spark, sf_dir))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as an empty string."""
    return quality.filter_by_quality(docs, plans.fit_quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-ID row per near-duplicate cluster, plus all rows with no words or no ID."""
    return JaccardJoin().deduplicate(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    original_text_col = unique_column_name(docs, "_before")
    redacted_df = secret_scan.redact_secrets(
        docs.withColumn(original_text_col, col("text"))
    )
    if "n_chars" in docs.columns:
        new_length = when(col("text") != col(original_text_col), length("text"))
        redacted_df = redacted_df.withColumn("n_chars", coalesce(new_length, "n_chars"))
    return redacted_df.drop(original_text_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk, with its packed position and token IDs.

    Null or empty text yields only the separator token. Use ``packing.assemble_sequences`` to
    concatenate the chunks into full sequences.
    """
    chunks_df = packing.chunk_documents(docs).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    packed_df = packing.pack_pieces(chunks_df)
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each stage's output as Parquet."""
    docs = on_all_cores(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
