"""Text quality classification based on which class's dictionary compresses a text better."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from itertools import chain, zip_longest

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adtally.llm.sampling import SampleLimits, draw_sample, text_summary_columns
from adtally.llm.tasks import map_values

# Texts are compressed in blocks. Compressed whole, a long text would mostly use back-references to
# itself, and the dictionaries would have little effect.
BLOCK_BYTES = 1024
DICTIONARY_BYTES = 110 * 1024

_COMPRESSION_LEVEL = 3
_FOLDS = 4
_LOW_RATIO_QUANTILE = 0.02
# Added to the text length when normalising sizes, to reduce noise from very short texts.
_DAMPING_BYTES = 64
_CLASS_LABELS = (0, 1)


@dataclass(frozen=True)
class QualityModel:
    """Compression dictionaries for bad and good text, with logistic calibration weights.

    ``usual_ratio`` is the compression ratio below which good text rarely falls. A fitted model has
    zero ``bias``, so a long text that compresses equally well with both dictionaries scores 0.5.
    """

    dictionaries: tuple[bytes, ...]
    weights: tuple[float, ...]
    usual_ratio: float = 0.0
    bias: float = 0.0

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is good."""
        raw = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        features = _compute_features(
            _compute_compression_sizes(self.dictionaries, raw), self.usual_ratio
        )
        return pa.array(_sigmoid((features * self.weights).sum(axis=1) + self.bias))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single-row Parquet table."""
        spark.createDataFrame(pa.Table.from_pylist([asdict(self)])).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model. Its scores are identical to the original's."""
        row = spark.read.parquet(path).first()
        dictionaries = tuple(map(bytes, row.dictionaries))
        return cls(dictionaries, tuple(row.weights), row.usual_ratio, row.bias)


def fit_quality(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> QualityModel:
    """Fit a model on a sample of the labelled documents, bounded by ``limits``.

    ``labels`` has ``doc_id`` and ``quality``: 0 is bad, 1 is good, and other values are ignored.
    A text with both labels is an example of both classes. Calibration uses out-of-fold sizes, since
    a text compresses too well with a dictionary trained on it, and weights the classes by label
    frequency. If a class has fewer than two texts, every score is the smoothed fraction of good
    labels.
    """
    valid_labels = labels.filter(col("quality").isin(*_CLASS_LABELS))
    valid_labels = valid_labels.select(
        "doc_id", col("quality").cast("int").alias("label")
    ).distinct()
    sample = draw_sample(
        docs,
        docs.select("doc_id", *text_summary_columns()).join(valid_labels, "doc_id"),
        limits,
    )
    class_texts = [
        [text.encode() for text in sample.get(label, [])] for label in _CLASS_LABELS
    ]
    counts = dict(valid_labels.groupBy("label").count().collect())
    priors = np.array([counts.get(label, 0) + 1 for label in _CLASS_LABELS], float)
    priors /= priors.sum()
    if min(map(len, class_texts)) < 2:
        return QualityModel(
            (b"", b""), (0.0, 0.0, 0.0), bias=np.log(priors[1] / priors[0])
        )

    fold_sizes, sample_labels = [], []
    for fold in range(_FOLDS):
        train_texts = [
            [text for i, text in enumerate(texts) if i % _FOLDS != fold]
            for texts in class_texts
        ]
        dictionaries = _build_dictionaries(train_texts)
        for label, texts in enumerate(class_texts):
            fold_sizes.append(
                _compute_compression_sizes(dictionaries, texts[fold::_FOLDS])
            )
            sample_labels += [label] * len(fold_sizes[-1])
    sizes = np.concatenate(fold_sizes)
    sample_labels = np.array(sample_labels)
    raw_size, _, compressed_size = sizes[sample_labels == 1].T
    usual_ratio = float(np.quantile(compressed_size / raw_size, _LOW_RATIO_QUANTILE))
    weights = _calibrate(_compute_features(sizes, usual_ratio), sample_labels, priors)
    return QualityModel(_build_dictionaries(class_texts), tuple(weights), usual_ratio)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, based only on the full ``text``, and ``predicted`` (1 if ``score`` >= 0.5).

    No rows are dropped. Null is scored as an empty string, and identical texts get equal scores.
    """
    scored = docs.withColumn("score", map_values(col("text"), model.score, "double"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, with their columns unchanged."""
    return docs.filter(map_values(col("text"), model.score, "double") >= min_score)


def _blocks(text: bytes) -> Iterable[bytes]:
    return (
        text[start : start + BLOCK_BYTES] for start in range(0, len(text), BLOCK_BYTES)
    )


def _build_dictionaries(class_texts: Sequence[Sequence[bytes]]) -> tuple[bytes, ...]:
    """Train one dictionary per class on equal numbers of blocks, taken round-robin from texts."""
    class_blocks = [
        list(filter(None, chain.from_iterable(zip_longest(*map(_blocks, texts)))))
        for texts in class_texts
    ]
    num_blocks = min(map(len, class_blocks))
    return tuple(_build_dictionary(blocks[:num_blocks]) for blocks in class_blocks)


def _build_dictionary(blocks: list[bytes]) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES,
            blocks,
            k=128,
            d=6,
            level=_COMPRESSION_LEVEL,
            split_point=1.0,
        )
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to the raw text as the dictionary.
        return b"".join(blocks)[:DICTIONARY_BYTES]
    return dictionary.as_bytes()


def _compute_compression_sizes(
    dictionaries: Sequence[bytes], texts: Sequence[bytes]
) -> np.ndarray:
    """Return each text's raw size and its compressed size with each dictionary, in bytes."""
    sizes = [list(map(len, texts))]
    for dictionary in dictionaries:
        compress = zstandard.ZstdCompressor(
            level=_COMPRESSION_LEVEL,
            dict_data=zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        ).compress
        sizes.append([sum(map(len, map(compress, _blocks(text)))) for text in texts])
    return np.array(sizes, float).T


def _compute_features(sizes: np.ndarray, usual_ratio: float) -> np.ndarray:
    """Compute three features per text: normalised size difference, shortness and repetition.

    The difference is near 0 for short texts, repetitive texts and texts unlike either class.
    Shortness and repetition (how much better than usual a text compresses) separate these cases.
    """
    raw_size, bad_size, good_size = sizes.T
    smoothed_size = raw_size + _DAMPING_BYTES
    repetition = (usual_ratio * raw_size - np.minimum(bad_size, good_size)).clip(0)
    return (
        np.stack([bad_size - good_size, smoothed_size - raw_size, repetition], axis=1)
        / smoothed_size[:, None]
    )


def _calibrate(
    features: np.ndarray, labels: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Fit Platt scaling by Newton's method, reweighting each class to match its prior."""
    counts = np.bincount(labels)
    targets = np.array([1 / (counts[0] + 2), (counts[1] + 1) / (counts[1] + 2)])[labels]
    sample_weights = (priors * len(labels) / counts)[labels]
    ridge = np.diag(1e-2 * features.var(axis=0) + 1e-6)
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - targets)) + ridge @ weights
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient) / 2
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
