"""Test the quality and language classifiers on held-out documents and synthetic edge cases."""

import base64

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from adtally.llm import language, plans, quality
from adtally.llm.sampling import SampleLimits, draw_sample, text_summary_columns
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support import collect_sorted

LABELS_SCHEMA = "doc_id long, quality int"
LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ten"),
    "bb": ("sch", "ü", "en"),
    "cc": ("да", "ко", "ни"),
}


def test_sample_respects_limits_and_ignores_duplicates_and_partitioning(spark):
    rows = [(n, generate_text(n, 10), "common") for n in range(300)] + [
        (0, "only one", "rare")
    ]
    rows += [(1, text, "rare") for text in (None, "", "long" * 100)] + [
        (2, "unlabelled", None)
    ]

    def sample_rows(rows, num_partitions, **limits):
        docs_df = table(spark, LABELLED_DOCS_SCHEMA, rows, num_partitions)
        candidates_df = docs_df.select(
            *text_summary_columns(), col("lang").alias("label")
        )
        return draw_sample(
            docs_df, candidates_df, SampleLimits(text_bytes=200, **limits)
        )

    sample = sample_rows(rows, 1, texts_per_label=20)
    assert {label: len(texts) for label, texts in sample.items()} == {
        "common": 20,
        "rare": 1,
    }
    assert sample_rows(rows[::-1] * 3, 4, texts=21) == sample
    assert (
        900
        < sum(map(len, sum(sample_rows(rows, 2, total_bytes=1000).values(), [])))
        <= 1000
    )


def test_quality_model_is_accurate_and_calibrated_on_held_out_data(spark, large_tables):
    labels = dict(read_stored_rows(large_tables, "labels", "doc_id", "quality"))
    scored = plans.quality_scores(spark, large_tables).collect()
    assert len(scored) == 10_000 and all(
        row.predicted == (row.score >= 0.5) for row in scored
    )
    eval_rows = [row for row in scored if row.held_out and row.doc_id in labels]
    scores, y_true = np.array([(row.score, labels[row.doc_id]) for row in eval_rows]).T
    assert (
        np.mean(scores[y_true == 1] >= 0.5) > 0.99
        and np.mean(scores[y_true == 0] < 0.5) > 0.95
    )
    assert (
        abs(scores.mean() - y_true.mean()) < 0.02
        and np.mean((scores - y_true) ** 2) < 0.01
    )


def test_out_of_distribution_text_is_not_confidently_rated_high_quality(
    spark, medium_tables
):
    noise_df = documents(
        spark, [base64.b64encode(np.random.default_rng(1).bytes(3000)).decode()]
    )
    scored_df = quality.score_quality(
        noise_df, plans.fit_quality_model(spark, medium_tables)
    )
    assert scored_df.first().score < 0.9


def test_quality_scoring_handles_edge_case_rows(spark):
    texts = [
        generate_text(n, 80).replace(" ", " " if n % 2 else "$$$ ") for n in range(40)
    ]
    labels = [(n, n % 2) for n in range(40)] * 2 + [
        (None, 1),
        (3, None),
        (4, 7),
        (99, 0),
    ]
    model = quality.fit_quality(
        documents(spark, texts), table(spark, LABELS_SCHEMA, labels)
    )
    good_text = generate_text(50, 80)
    bad_text = generate_text(51, 80).replace(" ", "$$$ ")
    texts = [good_text, bad_text, good_text[:50] + bad_text * 200, *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts).withColumn("score", lit("own"))
    scores = [
        score
        for _, score in collect_sorted(
            quality.score_quality(docs_df, model), "doc_id", "score"
        )
    ]
    assert scores[0] > 0.5 > max(scores[1:3]) and scores[3] == scores[4]
    assert all(0 <= score <= 1 for score in scores)
    filtered_rows = collect_sorted(
        quality.filter_by_quality(docs_df, model), "doc_id", "score"
    )
    assert filtered_rows == [
        (doc_id, "own") for doc_id, score in enumerate(scores) if score >= 0.5
    ]
    assert quality.score_quality(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    "qualities, share",
    [([], 0.5), ([1, 1], 0.75), ([0, 1, 0], 0.4), ([0, 1, 0, 1], 0.5)],
)
def test_quality_score_falls_back_to_smoothed_class_prior(spark, qualities, share):
    docs_df = documents(spark, "abcd")
    model = quality.fit_quality(
        docs_df, table(spark, LABELS_SCHEMA, enumerate(qualities))
    )
    scores = [row.score for row in quality.score_quality(docs_df, model).collect()]
    assert scores == pytest.approx([share] * 4, abs=1e-3)


def test_language_model_is_accurate_on_held_out_data(spark, medium_tables):
    labels = dict(read_stored_rows(medium_tables, "documents", "doc_id", "lang"))
    scored = plans.document_languages(spark, medium_tables).collect()
    assert len(scored) == len(labels) and all(0 <= row.score <= 1 for row in scored)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in scored if row.held_out])
        > 0.98
    )


def test_model_matches_exact_kernel_ridge_when_all_examples_are_landmarks(spark):
    def extract_ngrams(word):
        return {
            f" {word} "[start:][:n]
            for n in range(1, 5)
            for start in range(len(word) + 2)
        }

    def kernel(left, right):
        sets = [list(map(extract_ngrams, words)) for words in (left, right)]
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets[1]] for a in sets[0]]
        )

    train_labels = {"kalo": "aa", "loten": "aa", "schen": "bb", "ensch": "bb"}
    test_words = ["tenka", "schlo"]
    rows = [(0, word, lang) for word, lang in train_labels.items()]
    model = language.fit_languages(table(spark, LABELLED_DOCS_SCHEMA, rows), ridge=0.5)
    result_df = language.identify_languages(documents(spark, test_words), model)

    # A single-word text is also its own excerpt, so it appears twice in the training set.
    words = [*train_labels] * 2
    targets = np.eye(2)[[0, 0, 1, 1] * 2]
    expected = kernel(test_words, words) @ np.linalg.solve(
        kernel(words, words) + 0.5 * np.eye(8), targets
    )
    assert collect_sorted(result_df, "lang_pred", "score") == [
        ("aa", pytest.approx(expected[0, 0])),
        ("bb", pytest.approx(expected[1, 1])),
    ]


def test_language_identification_handles_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [(1, None, "dd"), (2, "123", "dd"), (3, "no language", None)]
    model = language.fit_languages(table(spark, LABELLED_DOCS_SCHEMA, rows))
    texts = [
        generate_text(99, 3, syllables).upper() for syllables in SYLLABLES.values()
    ]
    texts += ["1" * 200_000 + texts[1], "ひらがなだけで書いた文", None, "", "12 😀 _"]
    docs_df = documents(spark, texts).withColumns(
        {"score": lit("own"), "_fields": lit(1)}
    )
    result_df = language.identify_languages(docs_df, model)
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    predictions = [
        row[1:] for row in collect_sorted(result_df, "doc_id", "lang_pred", "score")
    ]
    assert [lang for lang, _ in predictions[:4]] == ["aa", "bb", "cc", "bb"]
    assert predictions[4][0] in SYLLABLES and predictions[5:] == [("und", 0.0)] * 3
    filtered_rows = collect_sorted(
        language.filter_identified(docs_df, model), "doc_id", "score"
    )
    assert filtered_rows == [(doc_id, "own") for doc_id in range(4)]


def test_model_without_training_data_predicts_undetermined_language(spark):
    empty_df = table(spark, LABELLED_DOCS_SCHEMA, [])
    model = language.fit_languages(empty_df)
    assert language.identify_languages(empty_df, model).collect() == []
    result_df = language.identify_languages(documents(spark, ["text"]), model)
    assert collect_sorted(result_df, "lang_pred", "score") == [("und", 0.0)]


@pytest.mark.parametrize("examples", [0, 12])
def test_models_round_trip_through_save_and_load(spark, tmp_path, examples):
    langs = [*SYLLABLES] * examples
    docs_df = table(
        spark,
        LABELLED_DOCS_SCHEMA,
        [(n, generate_text(n, 30, SYLLABLES[x]), x) for n, x in enumerate(langs)],
    )
    labels_df = docs_df.select(
        "doc_id", (col("lang") == "aa").cast("int").alias("quality")
    )
    quality_model = quality.fit_quality(docs_df, labels_df)
    language_model = language.fit_languages(docs_df)
    quality_model.save(spark, str(tmp_path / "quality"))
    language_model.save(spark, str(tmp_path / "language"))

    assert quality.QualityModel.load(spark, str(tmp_path / "quality")) == quality_model
    loaded_model = language.LanguageModel.load(spark, str(tmp_path / "language"))
    assert loaded_model.languages == language_model.languages
    assert np.array_equal(loaded_model.weights, language_model.weights)
