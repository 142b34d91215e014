"""Test the five-stage pipeline end to end on sample documents with injected synthetic cases."""

import shutil

import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from adtally.llm.tables import SCHEMAS
from adtally.sinks.scratch import materialize
from tests.llm.builders import replace_random_words, read_stored_rows, table
from tests.llm.test_packing import count_sequences

# Fake credential used only in tests.
SECRET = "password=madeUp4Tests"


@pytest.fixture(scope="module")
def clean_texts(medium_tables):
    labels = dict(read_stored_rows(medium_tables, "labels", "doc_id", "quality"))
    docs = read_stored_rows(medium_tables, "documents", "doc_id", "text")
    good_texts = [
        text for doc_id, text in docs if labels.get(doc_id) and len(text) > 3000
    ]
    # Reversing the word order preserves quality but avoids sharing shingles with the sample.
    return [" ".join(reversed(text.split())) for text in good_texts]


def test_pipeline_drops_bad_documents_keeps_clean_ones_and_redacts_secrets(
    spark, medium_tables, clean_texts, tokenizer, tmp_path
):
    clean_text, other_text = clean_texts[:2]
    texts_to_keep = [clean_text, f"{other_text} {SECRET} end"]
    texts_to_drop = [
        clean_text,
        replace_random_words(clean_text, 3, 1),
        clean_texts[2].replace(" ", "### "),
        None,
        "",
        "1 2 3",
    ]
    injected_rows = [
        (5000 + n, text, None, None, None)
        for n, text in enumerate(texts_to_keep + texts_to_drop)
    ]
    rows = [
        *read_stored_rows(medium_tables, "documents"),
        *injected_rows,
        injected_rows[0],
    ]
    table(spark, SCHEMAS["documents"], rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    shutil.copy(f"{medium_tables}/labels.parquet", tmp_path)

    pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    )
    assert (
        count_sequences(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048
    )
    ids_by_doc = {}
    for piece in pieces:
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.token_ids, "<u4").tolist()
        )
    texts = {
        doc_id: tokenizer.decode(ids[:-1])
        for doc_id, ids in ids_by_doc.items()
        if doc_id >= 5000
    }
    assert texts == {5000: clean_text, 5001: f"{other_text} [REDACTED] end"}
    assert len(ids_by_doc) > 700


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_preserve_extra_columns(spark, small_tables, clean_texts, is_empty):
    rows = [
        (1, f"{clean_texts[0]} {SECRET}", "en", "web", 0),
        (None,) * 5,
        (2, "", "en", "web", 0),
    ]
    conflicting_cols = (
        "score",
        "lang_pred",
        "predicted",
        "component_id",
        "secrets",
        "_before",
        "length",
    )
    docs_df = table(spark, SCHEMAS["documents"], [] if is_empty else rows * 2)
    docs_df = materialize(
        docs_df.withColumns(dict.fromkeys(conflicting_cols, lit("own")))
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        result_df = stage(spark, docs_df, small_tables)
        assert result_df.dtypes == docs_df.dtypes, name
        actual = result_df.collect()
        assert bool(actual) != is_empty and all(
            set(row[5:]) == {"own"} for row in actual
        ), name
    assert all(row.n_chars == len(row.text) for row in actual if row.text)
    assert (
        pack_stage(spark, docs_df, small_tables).filter("piece = 0").count()
        == docs_df.count()
    )
