"""Test corpus plans, comparing with reference SQL on samples with injected duplicates and nulls."""

import duckdb
import pytest
from pyspark.sql.functions import col, when

from adtally.llm import plans, plans_sql
from adtally.llm.__main__ import main
from tests.llm.builders import physical_plan
from tests.support import assert_same_rows

EXTRA_ROWS = {
    "documents": "SELECT * REPLACE (doc_id + 1000 AS doc_id, if(doc_id < 3, NULL, text) AS text)",
    "pages": "SELECT page_id + 1000, url, if(page_id < 3, NULL, html)",
    "embeddings": (
        "SELECT vec_id + 1000, if(vec_id < 3, NULL, "
        "list_transform(embedding, lambda x: (x + vec_id / 600)::FLOAT)), label"
    ),
}


@pytest.fixture(scope="module")
def tables(small_tables, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    with duckdb.connect() as connection:
        for name, extra_sql in EXTRA_ROWS.items():
            source = f"FROM '{small_tables}/{name}.parquet'"
            connection.sql(
                f"CREATE TABLE {name} AS {source} UNION ALL ({extra_sql} {source} LIMIT 30)"
            )
            connection.sql(f"COPY {name} TO '{data_dir}/{name}.parquet'")
        yield str(data_dir), connection


@pytest.mark.parametrize(
    "plan, sql",
    [
        (plans.near_duplicate_vectors, plans_sql.COSINE_GROUPS),
        (plans.nearest_vectors, plans_sql.BEST_INNER_PRODUCTS),
        (plans.near_duplicate_texts, plans_sql.JACCARD_GROUPS),
        (plans.archived_pages, plans_sql.ARCHIVE_RECORDS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plans_match_reference_sql(spark, tables, plan, sql):
    data_dir, connection = tables
    result_df = plan(spark, data_dir)
    expected = connection.sql(sql)
    assert result_df.columns == expected.columns
    assert_same_rows(result_df.collect(), expected.fetchall())


@pytest.mark.parametrize(
    "plan", [plans.quality_scores, plans.document_languages, plans.token_round_trip]
)
def test_plans_prune_columns_and_use_one_arrow_eval_without_shuffle(
    spark, small_tables, plan, monkeypatch
):
    monkeypatch.setattr(plans, "on_all_cores", lambda df: df)
    executed_plan = physical_plan(plan(spark, small_tables))
    assert (
        executed_plan.count("ArrowEvalPython") == 1 and "Exchange" not in executed_plan
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in executed_plan


@pytest.mark.parametrize(
    "plan, name, column",
    [
        (plans.quality_scores, "labels", "quality"),
        (plans.document_languages, "documents", "lang"),
    ],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_tables, tmp_path, plan, name, column
):
    baseline = sorted(plan(spark, small_tables).collect())
    is_held_out = col("doc_id").isin([row.doc_id for row in baseline if row.held_out])
    for table_name in ("documents", "labels"):
        df = spark.read.parquet(f"{small_tables}/{table_name}.parquet")
        if table_name == name:
            df = df.withColumn(column, when(is_held_out, "0").otherwise(col(column)))
        df.repartition(3).write.parquet(str(tmp_path / f"{table_name}.parquet"))
    assert_same_rows(plan(spark, str(tmp_path)).collect(), baseline)


def test_cli_runs_plan_and_writes_output(spark, small_tables, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        ["document_shards", "--data-dir", small_tables, "--output", output_path], spark
    )
    assert spark.read.parquet(output_path).count() == 200
