"""Language identification with a string kernel.

The kernel counts the character n-grams of length up to ``MAX_GRAM`` that two texts share,
normalised so that self-similarity is 1 (Ionescu, Popescu and Cahill, "Can characters reveal your
native language?", 2014). One ridge regression per language is solved in the span of a few landmark
texts (the Nystroem approximation).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.llm.frames import unique_column_name, with_fields
from adtally.llm.sampling import SampleLimits, draw_sample, text_summary_columns
from adtally.llm.tasks import flatten_lists, map_values

UNDETERMINED = "und"
MAX_GRAM = 4
# N-grams are hashed to 2**SLOT_BITS slots, which fixes the model size.
SLOT_BITS = 16

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_BATCH_TEXTS = 32
_STEP_CHARACTERS = 1 << 16


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and a weight matrix of shape (hash slots, languages).

    The kernel is an inner product of presence vectors, so the product of the landmarks and their
    ridge coefficients is precomputed instead of being recomputed for every batch.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a Parquet table with one row per language."""
        names = pa.array(self.languages, pa.string())
        weights = pa.array(list(self.weights.T), pa.list_(pa.float64()))
        spark.createDataFrame(
            pa.table({"lang": names, "weights": weights})
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a saved model. Its predictions are identical to the original's."""
        table = spark.read.parquet(path).toArrow().sort_by("lang")
        weights = flatten_lists(table["weights"])[0].reshape(len(table), 1 << SLOT_BITS)
        return cls(tuple(table["lang"].to_pylist()), weights.T.copy())


def fit_languages(
    docs: DataFrame,
    limits: SampleLimits = SampleLimits(),
    num_landmarks: int = 384,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a model on a bounded sample of the rows that have a ``lang`` and a letter in ``text``.

    Landmarks are selected round-robin across languages, with at least one per language. Every task
    holds the model in memory, which takes half a megabyte per language.
    """
    docs_with_letters = docs.filter(col("text").rlike(r"\p{L}"))
    candidates = docs_with_letters.select(
        *text_summary_columns(), col("lang").alias("label")
    )
    sample = draw_sample(docs, candidates, limits)
    languages = tuple(sorted(sample))
    per_language = [
        _generate_examples(sample[name], index) for index, name in enumerate(languages)
    ]
    examples = list(filter(None, chain.from_iterable(zip_longest(*per_language))))

    landmarks = examples[: max(num_landmarks, len(languages))]
    landmark_features = np.zeros((1 << SLOT_BITS, len(landmarks)), np.uint8)
    for column, (text, _) in enumerate(landmarks):
        landmark_features[:, column] = _ngram_presence(text)
    scale = 1 / np.sqrt(landmark_features.sum(axis=0))

    def compute_kernel(rows: list[tuple[str, int]]) -> np.ndarray:
        kernel = np.empty((len(rows), len(landmarks)))
        for row, (text, _) in zip(kernel, rows):
            overlap = landmark_features[_ngram_presence(text)]
            row[:] = (
                overlap.sum(axis=0, dtype=np.uint32) * scale / np.sqrt(len(overlap))
            )
        return kernel

    normal_matrix = ridge * compute_kernel(landmarks) + 1e-8 * np.eye(len(landmarks))
    moments = np.zeros((len(landmarks), len(languages)))
    for start in range(0, len(examples), 1024):
        batch = examples[start : start + 1024]
        kernel = compute_kernel(batch)
        normal_matrix += kernel.T @ kernel
        moments += kernel.T @ np.eye(len(languages))[[label for _, label in batch]]
    coefficients = np.linalg.solve(normal_matrix, moments) * scale[:, None]
    weights = np.concatenate(
        [chunk @ coefficients for chunk in np.split(landmark_features, 64)]
    )
    return LanguageModel(languages, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], based only on the full ``text``.

    The score is the highest regression output, scaled down when several languages score highly.
    Ties are broken alphabetically. Null texts and texts without letters get ``und`` with score 0,
    as does every text if the model has no languages. No rows are dropped.
    """
    return with_fields(docs, _prediction(docs, model))


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.25
) -> DataFrame:
    """Return the rows in any of the model's languages, with their columns unchanged.

    Drops texts without letters and texts that match no language, such as those in another script.
    """
    temp_col = unique_column_name(docs, "_prediction")
    prediction = col(temp_col)
    is_identified = (prediction.lang_pred != UNDETERMINED) & (
        prediction.score >= min_score
    )
    return (
        docs.withColumn(temp_col, _prediction(docs, model))
        .filter(is_identified)
        .drop(temp_col)
    )


def _prediction(docs: DataFrame, model: LanguageModel) -> Column:
    names = np.array([*model.languages, UNDETERMINED])
    # Broadcast the weights, which hold one value per hash slot and language.
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict(values: pa.Array) -> pa.Array:
        raw = (
            values.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        texts = [value.decode(errors="replace") for value in raw]
        labels = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        rows_with_letters = [
            row for row, text in enumerate(texts) if any(map(str.isalpha, text))
        ]
        for start in range(
            0,
            len(rows_with_letters) if broadcast_weights.value.size else 0,
            _BATCH_TEXTS,
        ):
            rows = rows_with_letters[start : start + _BATCH_TEXTS]
            features = [_ngram_presence(texts[row]) for row in rows]
            norms = np.sqrt([np.count_nonzero(slots) for slots in features])
            class_scores = (
                np.array(features, float) @ broadcast_weights.value / norms[:, None]
            )
            labels[rows] = class_scores.argmax(axis=1)
            class_scores = class_scores.clip(0)
            score[rows] = class_scores.max(axis=1) / class_scores.sum(axis=1).clip(1)
        # Round off floating-point noise, which depends on a text's position in its batch.
        return pa.StructArray.from_arrays(
            [names[labels], score.round(9)], ["lang_pred", "score"]
        )

    return map_values(col("text"), predict, "lang_pred string, score double")


def _generate_examples(texts: list[str], label: int) -> Iterator[tuple[str, int]]:
    """Yield each text and a snippet from its middle, so the model also learns short texts."""
    for index, text in enumerate(texts):
        words = text.split()
        yield text, label
        yield " ".join(words[len(words) // 2 :][: 1 + index % 12]), label


def _ngram_presence(text: str) -> np.ndarray:
    """Return the hashed n-gram presence vector of the full lower-cased text."""
    text = f" {text.lower()} "
    presence = np.zeros(1 << SLOT_BITS, bool)
    for start in range(0, len(text), _STEP_CHARACTERS):
        chunk = text[start : start + _STEP_CHARACTERS + MAX_GRAM - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        hashes = np.ones_like(code_points)
        for offset in range(min(MAX_GRAM, len(code_points))):
            hashes = (
                hashes[: len(code_points) - offset] + code_points[offset:]
            ) * _GOLDEN_RATIO
            presence[hashes >> (32 - SLOT_BITS)] = True
    return presence
