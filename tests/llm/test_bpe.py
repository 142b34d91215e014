"""Test the backtracking BPE encoder and the decoder against ``tokenizers`` on synthetic text."""

import hashlib
import itertools
import json
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from adtally.llm import bpe, plans
from tests.llm.builders import EDGE_CASE_TEXTS, documents, read_stored_rows, table
from tests.support import collect_sorted

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　as'éÉ1.!😀中\x00\x7f́",
    *(" ", "  ", "the", "'s", "'ll", "23", "aaaa", "====", "<|", "<|endoftext|>"),
]


def _unpack_token_ids(packed):
    return np.frombuffer(packed, "<u4").tolist()


@pytest.mark.parametrize("merger", [bpe.BacktrackingMerger, bpe.library_merger])
def test_encoder_matches_reference_on_edge_case_texts(tokenizer, merger):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(20_000)
    ]
    encoded = (
        bpe.Encoder(bpe.read_tokenizer(), merger).encode(pa.array(texts)).to_pylist()
    )
    for text, packed in zip(texts, encoded, strict=True):
        assert (
            _unpack_token_ids(packed)
            == tokenizer.encode(text, add_special_tokens=False).ids
        ), text


@pytest.mark.parametrize("seed", range(10))
def test_backtracking_matches_reference_for_random_merge_rules(seed):
    spec = json.loads(bpe.read_tokenizer())
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 14:
        pair = rng.choices(tokens, k=2)
        if "".join(pair) not in tokens:
            merges.append(pair)
            tokens.append("".join(pair))
    vocab_tokens = [*list(spec["model"]["vocab"])[:256], *reversed(tokens[2:])]
    spec["model"] |= {
        "vocab": dict(zip(vocab_tokens, itertools.count())),
        "merges": merges,
    }
    spec_json = json.dumps(spec | {"added_tokens": []})
    merger = bpe.BacktrackingMerger(spec_json)
    reference = Tokenizer.from_str(spec_json)
    for word in map("".join, itertools.product("ab", repeat=10)):
        assert _unpack_token_ids(merger(word)) == reference.encode(word).ids


def test_edge_case_rows_round_trip(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "x", "ab" * 100_000, "one<|endoftext|> two"]
    docs_df = documents(spark, texts).withColumns(
        {"token_ids": lit(1), "DECODED": lit(2)}
    )
    result_df = bpe.decode_texts(bpe.encode_texts(docs_df))
    assert result_df.columns == ["doc_id", "text", "token_ids", "decoded"]
    assert collect_sorted(bpe.encode_and_decode(docs_df)) == collect_sorted(result_df)
    actual = result_df.select(
        "text", bpe.unpack_ids(col("token_ids")), "decoded"
    ).collect()
    assert len(actual) == len(texts)
    for text, ids, decoded in actual:
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert decoded == (text or "")
    assert bpe.decode_texts(bpe.encode_texts(docs_df.limit(0))).collect() == []


def test_decoder_matches_reference_on_arbitrary_ids(spark, tokenizer):
    rng = random.Random(2)
    id_lists = [
        rng.choices([*range(400), 50256, 50257, 2**31], k=n % 9) for n in range(2000)
    ]
    rows = [
        (index, b"".join(map(bpe.pack_id, ids)) or None)
        for index, ids in enumerate(id_lists)
    ]
    decoded_df = bpe.decode_texts(table(spark, "row long, token_ids binary", rows))
    expected = tokenizer.decode_batch(id_lists, skip_special_tokens=False)
    assert collect_sorted(decoded_df, "row", "decoded") == list(enumerate(expected))


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(bpe.read_tokenizer()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "lower.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_tokenizer(str(tmp_path / "lower.json"))


def test_sample_document_digests_match_reference(spark, small_tables, tokenizer):
    def build_expected_row(doc_id, text):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        return doc_id, len(ids), *digests

    expected = itertools.starmap(
        build_expected_row,
        read_stored_rows(small_tables, "documents", "doc_id", "text"),
    )
    assert collect_sorted(plans.token_round_trip(spark, small_tables)) == sorted(
        expected
    )
