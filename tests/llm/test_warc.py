"""Test WARC round trips, file layout, interrupted writes and corruption on synthetic pages."""

import gzip
import hashlib

import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from adtally.llm import warc, warc_format
from adtally.sinks import files
from tests.llm.builders import EDGE_CASE_TEXTS, generate_text, table
from tests.support import normalize_rows, collect_sorted

SCHEMA = "page_id long, url string, html string"
WRITER = warc.WarcWriter(file_bytes=8000, min_shards=4)
PAGES = [
    (n, f"https://host{n % 7}.example/{n}", generate_text(n if n % 3 else 0, 200))
    for n in range(-20, 220)
]


def _read_archives(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def test_edge_case_pages_round_trip(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "x" * 999,
        "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n",
    ] * 2
    pages = [(n, f"https://example.org/é?{n}", text) for n, text in enumerate(texts)]
    pages += [pages[17], (None, "https://example.org/", "é" * 500)]
    input_rows = [
        *pages,
        (50, None, "no url"),
        (51, "https://example.org/a b\r\nPage-ID: 9", ""),
    ]
    output_dir = str(tmp_path / "with space")
    WRITER.write(
        table(spark, SCHEMA, input_rows).withColumn("payload", lit(1)), output_dir
    )

    records_df = warc.read_archives(spark, output_dir)
    revisits_df = records_df.filter("record_type = 'revisit'")
    digests = [hashlib.sha1(text.encode()).hexdigest() for text in texts[6:8]]
    assert collect_sorted(
        revisits_df, "page_id", "refers_to", "payload_bytes", "payload_digest"
    ) == [
        (6, 16, 300_000, digests[0]),
        *((page_id, 17, 1000, digests[1]) for page_id in (7, 17, None)),
    ]
    pages += [(50, "about:blank", "no url")]
    pages += [(51, "https://example.org/a%20b%0D%0APage-ID:%209", "")]
    expected = [(page_id, url, html or "") for page_id, url, html in pages]
    assert collect_sorted(warc.restore_pages(records_df)) == normalize_rows(expected)


def test_files_are_sorted_size_limited_deterministic_and_listed_in_manifest(
    spark, tmp_path
):
    manifest = WRITER.write(
        table(spark, SCHEMA, PAGES, 1), str(tmp_path / "a")
    ).collect()
    WRITER.write(table(spark, SCHEMA, PAGES[::-1], 5), str(tmp_path / "b"))
    archives = _read_archives(tmp_path / "a")
    assert archives == _read_archives(tmp_path / "b")
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(data), hashlib.sha256(data).hexdigest())
        for name, data in archives.items()
    }
    assert {row.shard for row in manifest} == {0, 1, 2, 3} and len(manifest) > 12
    assert max(map(len, archives.values())) <= 8000
    lines = b"".join(map(gzip.decompress, archives.values())).decode().split("\r\n")
    urls = [line.split()[1] for line in lines if line.startswith("WARC-Target-URI")]
    assert urls == sorted(url for _, url, _ in PAGES)
    assert lines.count("WARC-Type: warcinfo") == len(manifest)


def test_interrupted_write_is_not_committed_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    pages_df = table(spark, SCHEMA, PAGES)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", raise_interrupted)
        WRITER.write(pages_df, str(tmp_path))
    with pytest.raises(AnalysisException):
        warc.read_archives(spark, str(tmp_path))
    WRITER.write(pages_df, str(tmp_path))
    assert (
        collect_sorted(warc.restore_pages(warc.read_archives(spark, str(tmp_path))))
        == PAGES
    )
    with pytest.raises(FileExistsError):
        WRITER.write(pages_df, str(tmp_path))


def test_failed_task_does_not_commit_partial_file(spark, tmp_path, monkeypatch):
    original_pack_record = warc_format.pack_record
    calls = []

    def fail_midway(fields, block):
        calls.append(fields)
        if len(calls) > 3:
            raise OSError("lost on purpose")
        return original_pack_record(fields, block)

    pages_df = table(spark, SCHEMA, PAGES)
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="lost on purpose"
    ):
        patch.setattr(warc_format, "pack_record", fail_midway)
        WRITER.write(pages_df, str(tmp_path / "a"))
    assert any((tmp_path / "a").glob(".pages-*")) and not _read_archives(tmp_path / "a")
    for subdir in "ab":
        WRITER.write(pages_df, str(tmp_path / subdir))
    assert _read_archives(tmp_path / "a") == _read_archives(tmp_path / "b")


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda data: data.replace(b"200 OK", b"404 NO", 1), "is damaged"),
        (lambda data: data[: data.rindex(b"WARC/1.1")], "the manifest lists"),
    ],
)
def test_detects_corrupted_archive(spark, tmp_path, damage, complaint):
    WRITER.write(table(spark, SCHEMA, PAGES), str(tmp_path))
    archive_path = next(tmp_path.glob("*.warc.gz"))
    archive_path.write_bytes(
        gzip.compress(damage(gzip.decompress(archive_path.read_bytes())))
    )
    with pytest.raises(PythonException, match=complaint):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert WRITER.write(table(spark, SCHEMA, []), str(tmp_path)).collect() == []
    assert warc.read_archives(spark, str(tmp_path)).collect() == []
