"""Test that chunking and sequence packing are lossless, non-overlapping and space-efficient."""

import math
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from adtally.llm import packing, plans
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_stored_rows,
    table,
)
from tests.support import normalize_rows


def count_sequences(pieces, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length or 0)):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def expected_pieces(tokenizer, docs, capacity):
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        ends = sorted(range(len(ids), 0, -capacity))
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_index, start, end - start, zlib.crc32(ids[start:end])


def _lengths(spark, lengths):
    return table(spark, "number long, length long", enumerate(lengths))


def test_edge_case_documents_are_chunked_and_recoverable_from_sequences(
    spark, tokenizer
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (62, 63, 64, 127)),
        *(generate_text(n, n) for n in range(30)),
    ]
    docs = [*enumerate(texts), (3, "x"), (None, "no id")]
    docs_df = table(spark, "doc_id long, text string", docs).withColumn(
        "length", lit("clash")
    )
    packed_df = packing.pack_pieces(
        packing.chunk_documents(docs_df, capacity=64), capacity=64
    )
    pieces = packed_df.collect()
    checksummed_pieces = [(*piece[:4], zlib.crc32(piece.token_ids)) for piece in pieces]
    assert normalize_rows(checksummed_pieces) == normalize_rows(
        expected_pieces(tokenizer, docs, 64)
    )

    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(pieces, 64)
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.token_ids[4 * piece.offset :].startswith(piece.token_ids)
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_merges_underfull_bins_across_multiple_levels(spark):
    lengths = random.Random(1).choices(range(1, 12), k=3000)
    pieces = packing.pack_pieces(_lengths(spark, lengths), group_size=10).collect()
    assert sorted(piece.number for piece in pieces) == list(range(3000))
    # Without merging, the 300 groups would produce 300 sequences.
    assert count_sequences(pieces, 2048) <= 1.5 * math.ceil(sum(lengths) / 2048)


def test_merging_terminates_when_no_pieces_fit_together(spark):
    pieces = packing.pack_pieces(_lengths(spark, [1100] * 200), group_size=10).collect()
    assert count_sequences(pieces, 2048) == 200


def test_assigns_piece_to_best_fit_bin(spark):
    input_df = _lengths(spark, [7, 4, 4, 2, None]).withColumns(
        {"offset": lit(9), "_item": lit(1)}
    )
    packed_df = packing.pack_pieces(input_df, capacity=10)
    assert packed_df.columns == ["number", "length", "_item", "sequence_id", "offset"]
    assert packed_df.filter("length = 2").first().offset == 8


def test_rejects_oversized_piece(spark):
    with pytest.raises(PythonException, match="does not fit"):
        packing.pack_pieces(_lengths(spark, [11]), capacity=10)


def test_empty_input_returns_no_pieces(spark):
    assert (
        packing.pack_pieces(packing.chunk_documents(documents(spark, []))).collect()
        == []
    )


def test_packs_sample_documents_efficiently(spark, medium_tables, tokenizer):
    docs = read_stored_rows(medium_tables, "documents", "doc_id", "text")
    pieces = plans.packed_pieces(spark, medium_tables).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(
        expected_pieces(tokenizer, docs, 2048)
    )
    assert (
        count_sequences(pieces, 2048)
        <= 1.01 * sum(piece.length for piece in pieces) / 2048
    )
