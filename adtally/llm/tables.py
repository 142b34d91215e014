"""Schemas and reader for the input tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adtally.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema, widening narrower numeric types."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
