"""Plans that apply each corpus operator to a full table, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from adtally.llm import (
    bpe,
    language,
    maxscore,
    packing,
    quality,
    secret_scan,
    sharding,
    warc,
)
from adtally.llm.embedding_dedup import EmbeddingDedup
from adtally.llm.jaccard import JaccardJoin
from adtally.llm.tables import read_table
from adtally.sinks.scratch import Workspace
from adtally.sources.tables import on_all_cores

SHARDS = 40
# Per-row storage overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 16
# Every vector whose id is a multiple of this is a search query.
QUERY_STRIDE = 50


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Fit the quality classifier, holding out a third of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return quality.fit_quality(read_table(spark, data_dir, "documents"), labels)


def fit_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    """Fit the language classifier, holding out a fifth of the documents."""
    docs = read_table(spark, data_dir, "documents")
    return language.fit_languages(docs.filter(~_is_language_holdout()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is good, and whether its label was held out."""
    scored = quality.score_quality(
        _read_documents(spark, data_dir), fit_quality_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count within its label, and its component."""
    return EmbeddingDedup().groups(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum."""
    pieces = packing.chunk_documents(_read_documents(spark, data_dir))
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(checksummed)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five matches for every fiftieth embedding, by quantised inner product."""
    terms = maxscore.quantised_terms(col("embedding")).alias("terms")
    items = read_table(spark, data_dir, "embeddings").select("vec_id", terms)
    return maxscore.find_top_matches(
        items.filter(col("vec_id") % QUERY_STRIDE == 0), items
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based findings."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    def count_secrets(kind: str) -> Column:
        return size(F.filter("secrets", lambda span: span.kind == kind)).cast("long")

    rule_spans = F.filter("secrets", lambda span: span.kind != secret_scan.ENTROPY)
    return secret_scan.scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            count_secrets(rule.kind).alias(f"n_{rule.kind}")
            for rule in secret_scan.RULES
        ),
        sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate component."""
    return JaccardJoin().groups(_read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC archives, read them back and return each page's record metadata."""
    archive_dir = Workspace(spark, "archives").path("pages")
    warc.WarcWriter().write(read_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    return bpe.encode_and_decode(_read_documents(spark, data_dir)).select(
        "doc_id",
        bpe.count_ids(col("token_ids")).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot by id, and its shard if one more shard were added."""
    text = coalesce("text", lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        doc_metadata, "doc_id", SHARDS, ties=["text_crc32", "size"]
    )
    return sharded.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, and whether it was held out from training."""
    model = fit_language_model(spark, data_dir)
    predictions = language.identify_languages(_read_documents(spark, data_dir), model)
    held_out = _is_language_holdout().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


PLANS = (
    quality_scores,
    near_duplicate_vectors,
    packed_pieces,
    nearest_vectors,
    secret_findings,
    near_duplicate_texts,
    archived_pages,
    token_round_trip,
    document_shards,
    document_languages,
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return on_all_cores(read_table(spark, data_dir, "documents"))


def _is_quality_holdout() -> Column:
    return _fold_id(3).eqNullSafe(1)


def _is_language_holdout() -> Column:
    return _fold_id(5).eqNullSafe(0)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
