"""Bounded sampling of labelled texts for classifier training."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, octet_length, xxhash64

from adtally.operators.joins import with_group_aggregates
from adtally.operators.ranking import top_per_group


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training data collected to the driver, regardless of corpus size.

    Texts are never truncated; those larger than ``text_bytes`` are excluded from training.
    """

    texts_per_label: int = 1000
    texts: int = 20_000
    text_bytes: int = 1 << 20
    total_bytes: int = 32 << 20


def text_summary_columns() -> list[Column]:
    """Return fingerprint and size columns for ``text``, so sampling avoids shuffling the text."""
    return [xxhash64("text").alias("fingerprint"), octet_length("text").alias("size")]


def draw_sample(docs: DataFrame, candidates: DataFrame, limits: SampleLimits) -> dict:
    """Sample distinct non-empty texts from ``docs``, grouped by label.

    ``candidates`` has the ``text_summary_columns`` and a ``label``; null labels are ignored. Labels
    are sampled round-robin up to ``limits``. Selection and order follow a hash of the text, so they
    are independent of ids, duplicates and partitioning.
    """
    eligible = candidates.dropna(subset="label").filter(
        col("size").between(1, limits.text_bytes)
    )
    deduplicated = eligible.select("label", "fingerprint", "size").distinct()
    # Hashes are uniform, so the smallest fall within a predictable fraction of the range. Prefilter
    # to that fraction, with a wide margin, because each label is ranked in a single task.
    with_counts = with_group_aggregates(deduplicated, ["label"], {"texts": count("*")})
    expected_rank = (col("fingerprint") / 2.0**64 + 0.5) * col("texts")
    prefiltered = with_counts.filter(expected_rank <= 1.2 * limits.texts_per_label + 50)
    ranked = top_per_group(
        prefiltered, ["label"], [col("fingerprint")], limits.texts_per_label
    )
    selected, remaining_bytes = [], limits.total_bytes
    for row in ranked.orderBy("rank", "label").limit(limits.texts).collect():
        if row.size <= remaining_bytes:
            selected.append(row)
            remaining_bytes -= row.size

    fingerprints = pa.array([row.fingerprint for row in selected], pa.int64())
    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    matched_docs = docs.select(*text_summary_columns(), "text").join(
        sample_keys, "fingerprint", "semi"
    )
    text_by_fingerprint = dict(
        matched_docs.select("fingerprint", "text").distinct().collect()
    )
    sample = defaultdict(list)
    for row in selected:
        sample[row.label].append(text_by_fingerprint[row.fingerprint])
    return dict(sample)
