"""Read and write web pages as WARC archives with byte-for-byte reproducible output.

Tasks access storage through PyArrow, which supports local paths, HDFS and common object stores.
"""

from __future__ import annotations

import hashlib
import math
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    lpad,
    make_valid_utf8,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from adtally.llm import warc_format
from adtally.llm.frames import hash_bucket
from adtally.llm.tasks import SLICE_BYTES, map_values
from adtally.operators.joins import lookup_join, union_all
from adtally.sinks import files
from adtally.sinks.scratch import materialize

MANIFEST_SCHEMA = "file string, shard int, records long, bytes long, sha256 string"
RECORDS_SCHEMA = (
    "page_id long, url string, record_type string, record_id string, payload_bytes long, "
    "payload_digest string, refers_to long, refers_to_record string, payload binary, file string"
)

# Estimated header size per record for shard balancing, and keys sampled per shard boundary.
_HEADER_BYTES = 512
_SAMPLES_PER_SHARD = 16


@dataclass(frozen=True)
class WarcWriter:
    """Writer for sharded WARC archives.

    A shard is a URL range written by one task. There are about ``min_shards`` shards, or enough to
    give each ``shard_bytes`` of payload. A shard rolls over to a new file before the compressed
    size exceeds ``file_bytes``; only a single-page file can be larger. Payloads of at least
    ``revisit_bytes`` are deduplicated. Every record is timestamped with ``captured``, never with
    the system clock.
    """

    captured: str = "1970-01-01T00:00:00Z"
    revisit_bytes: int = 1000
    file_bytes: int = 256 << 20
    shard_bytes: int = 4 << 30
    min_shards: int = 16

    def write(self, pages: DataFrame, folder: str) -> DataFrame:
        """Write one record per (``page_id``, ``url``, ``html``) row and return the manifest.

        Records are sorted by URL and id. For a deduplicated payload, the page with the largest id
        becomes the response record and the rest, including duplicates of that page, become revisit
        records. Null html is an empty payload, a null id sorts first and is omitted from the
        record, and a missing URL becomes ``about:blank``. Other columns are ignored. Rows that are
        identical in all three columns are streamed through a single task.

        Files are renamed into place once complete, and the manifest is committed last. Without a
        manifest the folder is not a valid archive and the write can be retried. If one exists,
        ``FileExistsError`` is raised.
        """
        spark = pages.sparkSession
        folder = files.qualify_path(spark, folder)
        if files.exists(spark, _manifest_path(folder)):
            raise FileExistsError(f"{folder} holds an archive already")

        keyed_pages = _with_page_keys(pages)
        metadata = materialize(
            keyed_pages.withColumn("size", length("payload")).drop("payload")
        )
        boundaries = self._borders(metadata)
        boundaries_bc = spark.sparkContext.broadcast(boundaries)

        def find_shards(keys: pa.Array) -> pa.Array:
            return pa.array(
                [bisect_right(boundaries_bc.value, key) for key in keys.to_pylist()],
                "int32",
            )

        # Each revisit marker sorts just before its pages, so payloads are shuffled only once.
        sorted_rows = (
            union_all([keyed_pages.drop("content"), self._revisit_notices(metadata)])
            .withColumn("shard", map_values(col("key"), find_shards, "int"))
            .repartitionById(len(boundaries) + 1, "shard")
            .sortWithinPartitions("key", col("original").isNull())
        )
        capture_time = self.captured
        max_file_bytes = self.file_bytes
        manifest = sorted_rows.mapInArrow(
            lambda batches: _write_shards(
                batches, folder, capture_time, max_file_bytes
            ),
            MANIFEST_SCHEMA,
        )
        staging_path = f"{folder}/.manifest-{uuid.uuid4().hex}"
        manifest.write.json(staging_path)
        files.move(spark, staging_path, _manifest_path(folder))
        return read_manifest(spark, folder)

    def _borders(self, metadata: DataFrame) -> list[bytes]:
        """Return the shard boundaries: the start key of every shard except the first.

        Spark's range partitioning resamples on every run, so keys are instead sampled by hash,
        weighted by record size. The sample size scales with the number of shards.
        """
        record_bytes = col("size").cast("long") + _HEADER_BYTES
        total_bytes = metadata.agg(F.sum(record_bytes)).first()[0] or 1
        num_shards = max(self.min_shards, math.ceil(total_bytes / self.shard_bytes))
        sample_interval = math.ceil(total_bytes / (num_shards * _SAMPLES_PER_SHARD))
        sample = (
            metadata.where(hash_bucket(sample_interval, "key") < record_bytes)
            .select("key")
            .distinct()
        )
        keys = sorted(bytes(row.key) for row in sample.collect())
        return sorted(
            {
                keys[len(keys) * shard // num_shards]
                for shard in range(1, num_shards)
                if keys
            }
        )

    def _revisit_notices(self, metadata: DataFrame) -> DataFrame:
        """Return markers mapping each key with a deduplicated payload to its ``original`` page."""
        large_pages = metadata.where(col("size") >= self.revisit_bytes)
        originals = large_pages.groupBy("content").agg(
            F.count("*").alias("pages"),
            F.max(struct("page_id", "key", "url")).alias("original"),
        )
        markers = lookup_join(large_pages, originals.where("pages > 1"), ["content"])
        return markers.select("key", "original").distinct()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive file with its name, shard, page count, size and SHA-256."""
    return spark.read.schema(MANIFEST_SCHEMA).json(
        _manifest_path(folder), mode="FAILFAST"
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the page records of the files in the manifest, using one task per file.

    A revisit record has a null ``payload`` but retains its size and digest, and references its
    response by page id and record id. A digest mismatch, missing file or missing record fails the
    job.
    """
    folder = files.qualify_path(spark, folder)
    manifest = read_manifest(spark, folder).select("file", "records")
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for record in chain.from_iterable(
            _read_file(folder, **entry) for entry in _rows(batches)
        ):
            buffer.append(record)
            buffered_bytes += len(record["payload"] or b"") + _HEADER_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return manifest.repartitionByRange(max(1, manifest.count()), "file").mapInArrow(
        read_partition, RECORDS_SCHEMA
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Rebuild pages from ``read_archives`` output, resolving revisits to their response's html."""
    responses = records.where("record_type = 'response'")
    payloads = responses.select(col("record_id").alias("refers_to_record"), "payload")
    revisits = records.where("record_type = 'revisit'").drop("payload")
    pages = responses.unionByName(lookup_join(revisits, payloads, ["refers_to_record"]))
    return pages.select("page_id", "url", col("payload").cast("string").alias("html"))


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest"


def _with_page_keys(pages: DataFrame) -> DataFrame:
    """Return pages with ``payload``, its ``content`` hash, and a binary sort ``key``."""
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    url = make_valid_utf8("url").alias("url")
    normalized = pages.select(col("page_id").cast("long"), url, payload)
    unsigned_id = lpad(F.hex(col("page_id").bitwiseXOR(lit(-(2**63)))), 16, "0")

    def empty_if_null(value: Column | str) -> Column:
        return coalesce(value, lit(""))

    key = concat_ws(
        "\0", empty_if_null("url"), empty_if_null(unsigned_id), "content"
    ).cast("binary")
    return normalized.withColumn("content", sha2("payload", 256)).withColumn("key", key)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def _open_folder(folder: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", folder.removeprefix("file:")))


def _iter_page_records(rows: Iterable[dict], capture_time: str) -> Iterator[bytes]:
    """Yield compressed WARC records from sorted pages and revisit markers."""
    for key, group in groupby(rows, itemgetter("key")):
        original, occurrence_counter = None, count()
        for row in group:
            if row["original"]:
                original = row["original"]
                continue
            occurrence = next(occurrence_counter)
            block = warc_format.build_http_headers(len(row["payload"]))
            fields = {
                "WARC-Type": "response",
                "WARC-Record-ID": warc_format.record_id(b"%b %d" % (key, occurrence)),
                "WARC-Date": capture_time,
                "WARC-Target-URI": warc_format.target_uri(row["url"]),
                "WARC-Payload-Digest": warc_format.digest(row["payload"]),
                "Page-ID": row["page_id"],
                "Content-Type": "application/http; msgtype=response",
            }
            if original and (key != original["key"] or occurrence):
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": warc_format.REVISIT_PROFILE,
                    "WARC-Refers-To": warc_format.record_id(original["key"] + b" 0"),
                    "WARC-Refers-To-Target-URI": warc_format.target_uri(
                        original["url"]
                    ),
                    "WARC-Refers-To-Date": capture_time,
                    "Refers-To-Page-ID": original["page_id"],
                }
            else:
                block += row["payload"]
            yield warc_format.pack_record(fields, block)


def _build_warcinfo_record(filename: str, capture_time: str) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": warc_format.record_id(f"{filename} {capture_time}".encode()),
        "WARC-Date": capture_time,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_format.pack_record(
        fields, b"software: adtally\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_shards(
    batches: Iterable[pa.RecordBatch],
    folder: str,
    capture_time: str,
    max_file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write WARC files and yield their manifest rows. Retries overwrite them idempotently."""
    fs, root = _open_folder(folder)
    fs.create_dir(root)
    for shard, rows in groupby(_rows(batches), itemgetter("shard")):
        records = _iter_page_records(rows, capture_time)
        file_counter = count()
        record = next(records, None)
        while record:
            filename = f"pages-{shard:05d}-{next(file_counter):05d}.warc.gz"
            staging_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
            warcinfo = _build_warcinfo_record(filename, capture_time)
            checksum, page_count = hashlib.sha256(warcinfo), 0
            with fs.open_output_stream(
                staging_path, compression=None, buffer_size=1 << 20
            ) as out:
                size = out.write(warcinfo)
                while record and (
                    not page_count or size + len(record) <= max_file_bytes
                ):
                    checksum.update(record)
                    size, page_count = size + out.write(record), page_count + 1
                    record = next(records, None)
            fs.move(staging_path, f"{root}/{filename}")
            entry = [
                [filename],
                pa.array([shard], "int32"),
                [page_count],
                [size],
                [checksum.hexdigest()],
            ]
            yield pa.record_batch(
                entry, ["file", "shard", "records", "bytes", "sha256"]
            )


def _read_file(folder: str, file: str, records: int) -> Iterator[dict]:
    fs, root = _open_folder(folder)
    page_count = 0
    with fs.open_input_stream(
        f"{root}/{file}", compression=None, buffer_size=1 << 20
    ) as stream:
        for fields, block in warc_format.read_records(stream):
            if fields["warc-type"] == "warcinfo":
                continue
            headers, payload = warc_format.parse_http_response(block)
            is_response = fields["warc-type"] == "response"
            if (
                is_response
                and warc_format.digest(payload) != fields["warc-payload-digest"]
            ):
                raise ValueError(
                    f"the payload of {fields['warc-record-id']} in {file} is damaged"
                )
            page_id, refers_to = (
                fields.get(name) for name in ("page-id", "refers-to-page-id")
            )
            page_count += 1
            yield {
                "page_id": page_id and int(page_id),
                "url": fields["warc-target-uri"],
                "record_type": fields["warc-type"],
                "record_id": fields["warc-record-id"],
                "payload_bytes": int(headers["content-length"]),
                "payload_digest": warc_format.digest_as_hex(
                    fields["warc-payload-digest"]
                ),
                "refers_to": refers_to and int(refers_to),
                "refers_to_record": fields.get("warc-refers-to"),
                "payload": payload if is_response else None,
                "file": file,
            }
    if page_count != records:
        raise ValueError(
            f"{file} holds {page_count} pages, but the manifest lists {records}"
        )
