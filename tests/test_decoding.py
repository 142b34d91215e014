"""Tests for decoding JSON messages and stored documents, with Python's parser as the reference.

All payloads, valid or malformed, are synthetic.
"""

import json
import random
import re

import pyarrow.parquet as pq

from adtally.features.counts import COUNT_KEYS, count_impressions
from adtally.features.documents import METRIC_NAME, build_device_documents
from adtally.plans.inputs import read_week
from adtally.plans.loading import exchange_lines_ingest, late_lines_merge
from adtally.plans.store import store_documents_flatten
from adtally.plans.streams import stream_lines_dedup
from adtally.sources.exchange_lines import parse_lines
from adtally.sources.stored_documents import decode_documents, flatten_counts
from tests.support import RUN, make_arrow_table, make_df, normalize_rows, collect_sorted

LINES = [
    None,
    "",
    "null",
    "17",
    "{}",
    '[{"request_unixtime":1}]',
    ' {"request_unixtime" : 1, "app_id":"\\u00e9 \\"x\\""}\n',
    '{"request_unixtime":1} and more',
    '{"request_unixtime":1}{"request_unixtime":2}',
    '{"request_unixtime":1},{"request_unixtime":2}',
    '{"request_unixtime":1},{"_seal":"0"}]}',
    '{"request_unixtime":1}],"parts":[{},{"request_unixtime":1}',
    "{'request_unixtime':1}",
    '{"request_unixtime":1,}',
    '{"request_unixtime":01}',
    '{"request_unixtime":1,"other":NaN}',
    '{"request_unixtime":1,"app_id":"tab\t,"os":"x"}',
    '{"request_unixtime":"1"}',
    '{"request_unixtime":1.0}',
    '{"request_unixtime":1e3}',
    '{"request_unixtime":true}',
    '{"request_unixtime":[1]}',
    '{"request_unixtime":9223372036854775807,"request_id":-9223372036854775808}',
    '{"request_unixtime":9223372036854775808}',
    '{"request_unixtime":null,"request_id":"x"}',
    '{"request_unixtime":"x","request_unixtime":2,"app_id":"a","app_id":null}',
    '{"request_unixtime":2,"request_unixtime":null}',
    '{"REQUEST_UNIXTIME":1,"ext":{"request_unixtime":1,"a":1,"a":2}}',
    '{"request_unixtime":1,"app_id":{"z": [1, 2.5, null], "a": true}}',
    '{"request_unixtime":1,"app_id":5228,"error":"x","_seal":1}',
]


def _parse_json_object(text):
    """Parse ``text`` as a JSON object, raising ``ValueError`` if it is not one."""
    value = json.loads(text or "", parse_constant=int)
    if not isinstance(value, dict):
        raise ValueError("not an object")
    return value


def _is_int64(value):
    return type(value) is int and -(2**63) <= value < 2**63


def _corrupted_copies(text, count):
    """Yield copies of ``text`` with one character randomly deleted, inserted or replaced."""
    rng = random.Random(len(text))
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *'{}[]",:\\ 1x']) + text[
            pos + rng.randrange(2) :
        ]


def _expected_message(line):
    try:
        message = _parse_json_object(line)
    except ValueError:
        return "malformed", None, None, None
    timestamp, request_id, app_id = map(
        message.get, ("request_unixtime", "request_id", "app_id")
    )
    if not all(value is None or _is_int64(value) for value in (timestamp, request_id)):
        return "bad_type", None, None, None
    if timestamp is None:
        return "no_time", None, None, None
    if app_id is not None and not isinstance(app_id, str):
        app_id = json.dumps(app_id, separators=(",", ":"))
    return "ok", timestamp, request_id, app_id


def _expected_leaves(text):
    def walk(node, path):
        if len(path) == 5:
            if not (_is_int64(node) and re.fullmatch(r"-?[0-9]+", path[-1])):
                raise ValueError("not a count per day")
            return [(*path[:-1], int(path[-1]), node)]
        members = _parse_json_object(
            node if isinstance(node, str) else json.dumps(node)
        )
        return [
            leaf for key, child in members.items() for leaf in walk(child, (*path, key))
        ]

    try:
        leaves = walk(_parse_json_object(text).get(METRIC_NAME), ())
        return sorted({leaf[:-1]: leaf for leaf in leaves}.values())
    except ValueError:
        return None


def _make_document(daily_counts, escaped=()):
    """Nest ``daily_counts`` in a document, encoding the levels in ``escaped`` as JSON strings."""
    text = daily_counts
    for depth, key in enumerate(['a"p\\p}', "activity", "unit", "adx", METRIC_NAME]):
        text = f"{{{json.dumps(key)}:{json.dumps(text) if depth in escaped else text}}}"
    return text


def test_parse_lines_matches_strict_json_parser(spark):
    valid_line = (
        '{"request_id":7,"app_id":"a\\\\b","ext":{"sizes":[3,5]},"request_unixtime":12}'
    )
    lines = [*LINES, *_corrupted_copies(valid_line, 1500)]
    lines_df = make_df(
        spark, "exchange_lines", [(i, 0, line) for i, line in enumerate(lines)]
    )
    columns = ("line_id", "status", "request_unixtime", "request_id", "app_id")
    for line, (_, *parsed) in zip(
        lines, collect_sorted(parse_lines(lines_df), *columns), strict=True
    ):
        assert tuple(parsed) == _expected_message(line), line


def test_line_parsing_handles_duplicate_keys_and_extreme_values(spark, tmp_path):
    nested_array = "[" * 1200 + "]" * 1200
    long_key = 'n\\"' * 30_000
    app_id_cases = {
        "12345678.5": "12345678.5",
        "1e999": "1e999",
        "0.12345678901234567890123": "0.12345678901234567890123",
        "9" * 2000: "9" * 2000,
        '{"a": [1.50, -0, "2"], "a": 2E+3}': '{"a":[1.50,-0,"2"],"a":2E+3}',
        nested_array[300:-300]: nested_array[300:-300],
        f'{{"{long_key}" : 1}}': f'{{"{long_key}":1}}',
        f'"x","ext":{nested_array},"{long_key}":1': "x",
        '"y","price_micros":{"a":1,"a":2},"price_micros":7': "y",
    }
    prefix = '{"request_unixtime":1,"request_id":{"a":1,"a":2}'
    lines = [
        f'{prefix},"request_id":{i},"app_id":{app_id}}}'
        for i, app_id in enumerate(app_id_cases)
    ]
    # The second line is valid JSON, but app_id is nested too deeply for Spark to return as text.
    lines += [prefix + "}", f'{{"request_unixtime":1,"app_id":{nested_array}}}']
    rows = [(i, 0, line) for i, line in enumerate(lines)]
    pq.write_table(
        make_arrow_table("exchange_lines", rows), tmp_path / "exchange_lines.parquet"
    )
    pq.write_table(
        make_arrow_table("impressions", []), tmp_path / "impressions.parquet"
    )

    expected = list(enumerate(app_id_cases.values()))
    loaded_df = exchange_lines_ingest(spark, str(tmp_path))
    assert (
        collect_sorted(loaded_df.filter("status = 'ok'"), "request_id", "app_id")
        == expected
    )
    rejected = collect_sorted(loaded_df.filter("status <> 'ok'"), "line_id", "status")
    assert rejected == [(9, "bad_type"), (10, "malformed")]
    assert (
        collect_sorted(stream_lines_dedup(spark, str(tmp_path)), "request_id", "app_id")
        == expected
    )
    assert collect_sorted(late_lines_merge(spark, str(tmp_path))) == [
        ("1970-01-01", 0, 9, 9, 7)
    ]


def test_document_decoding_handles_duplicate_keys(spark, tmp_path):
    documents = {
        "odd time": _make_document('{"1":2}')[:-1] + ',"updated_at":{"a":1,"a":2}}',
        "overruled": _make_document('{"1":{"a":1,"a":2},"1":3}'),
        "respelled": _make_document('{"1":2,"01":3}'),
        "respelled twice": _make_document('{"1":2,"01":3,"1":4}', escaped=[0]),
    }
    rows = [(ifa, 0, None, document) for ifa, document in documents.items()]
    pq.write_table(
        make_arrow_table("store_records", rows), tmp_path / "store_records.parquet"
    )
    flattened_df = store_documents_flatten(spark, str(tmp_path))
    assert collect_sorted(
        flattened_df, "ifa", "day_start", "impressions", "updated_at"
    ) == [(ifa, 1, count, None) for ifa, count in zip(documents, [2, 3, 3, 4])]


def test_document_decoding_is_all_or_nothing(spark):
    daily_counts = [
        '{"1":2,"-3":4}',
        "{}",
        '{"1":"x","1":5}',
        '{"1":5,"1":"x"}',
        '{"1":1,"2":"2"}',
    ]
    daily_counts += [
        '{"1":1.0}',
        '{"1":null}',
        '{"x":1}',
        '{"1.0":1}',
        '{"1":{}}',
        "[]",
        "null",
        "{} x",
    ]
    documents = [
        _make_document(d, escaped)
        for d in daily_counts
        for escaped in [(), (0,), (1, 3), range(5)]
    ]
    documents += [
        None,
        "",
        "{}",
        json.dumps(documents[0]),
        documents[0].replace('{"adx"', '{"adx":7,"adx"'),
    ]
    documents += [
        *_corrupted_copies(documents[0], 400),
        *_corrupted_copies(documents[2], 400),
    ]
    records_df = make_df(spark, "ifa bigint, imp_data string", enumerate(documents))
    decoded = dict(decode_documents(records_df).select("ifa", "leaves").collect())
    for i, document in enumerate(documents):
        leaves = decoded[i]
        assert (leaves and normalize_rows(leaves)) == _expected_leaves(
            document
        ), document


def test_duplicate_key_in_large_object_keeps_last_value(spark):
    daily_counts = ",".join(f'"{day}":1' for day in range(50_000))
    records_df = make_df(
        spark,
        "ifa string, imp_data string",
        [("a", _make_document(f'{{{daily_counts},"7":9}}'))],
    )
    counts = dict(
        collect_sorted(
            flatten_counts(decode_documents(records_df)), "day_start", "impressions"
        )
    )
    assert counts == dict.fromkeys(range(50_000), 1) | {7: 9}


def test_decodes_very_long_key(spark):
    documents = [_make_document('{"1":2}', escaped) for escaped in [(), range(5)]]
    rows = [
        ("a", document.replace('"unit', '"' + "u" * 60_000)) for document in documents
    ]
    decoded_df = flatten_counts(
        decode_documents(make_df(spark, "ifa string, imp_data string", rows))
    )
    assert (
        collect_sorted(decoded_df, "adunit", "impressions") == [("u" * 60_000, 2)] * 2
    )


def test_flattens_sample_store_records(spark, small_tables):
    expected = [
        (record["ifa"], *leaf, json.loads(record["imp_data"])["updated_at"])
        for record in pq.read_table(f"{small_tables}/store_records.parquet").to_pylist()
        for leaf in _expected_leaves(record["imp_data"]) or []
    ]
    assert expected and collect_sorted(
        store_documents_flatten(spark, small_tables)
    ) == normalize_rows(expected)


def test_counts_round_trip_through_documents(spark, awkward_tables):
    counts_df = count_impressions(read_week(spark, awkward_tables, RUN))
    decoded_df = flatten_counts(
        decode_documents(build_device_documents(counts_df, RUN))
    )
    columns = (*COUNT_KEYS, "impressions")
    assert collect_sorted(decoded_df, *columns) == collect_sorted(
        counts_df.dropna(subset="app_id"), *columns
    )
