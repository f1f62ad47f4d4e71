"""Write, normalise and read web archives (WARC).

An archive compressed as a single gzip stream is not splittable, so one task must read it
sequentially. Normalisation decompresses the file once, rewrites each record as a separate gzip
member, and lists the members in a sidecar index. Any record can then be fetched with one seek, and
multiple tasks can read a file in parallel. Tasks stream files through Arrow's file systems (local,
HDFS, S3, GCS), holding one record in memory at a time.
"""

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    floor,
    length,
    lit,
    sha1,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from millrace.llm.frames import shuffle_partitions
from millrace.llm.warc_format import (
    HEADER_TERMINATOR,
    GZIP_WBITS,
    CorruptArchiveError,
    create_file,
    format_record,
    gzip_member,
    open_file,
    sha1_base32,
    split_records,
)
from millrace.operators.skew import lookup_join
from millrace.sources import paths
from millrace.sources.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]"
INDEX_SUFFIX = ".index.jsonl"
BATCH_BYTES = 8 * 2**20
# With more files than this, tasks normalise multiple files sequentially.
MAX_TASKS = 50_000

INDEX_SCHEMA = (
    "archive string, offset long, length long, record_id string, record_type string, url string, "
    "declared_digest string"
)
MANIFEST_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "archive": pa.string(),
        "records": pa.int64(),
        "damage": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


@dataclass(frozen=True)
class NormalisedArchives:
    """A ``folder`` of indexed archives, and a ``manifest`` with one row per source file."""

    folder: str
    manifest: DataFrame


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 256 * 2**20,
    level: int = 1,
) -> DataFrame:
    """Write one record per page into whole-file gzip archives, and return each file's ``path``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ``page_id`` is written as a
    response and the others as revisits that reference it. Rows tied on that ID are all responses,
    and null IDs sort lowest. Unsafe characters in ``url`` are percent-encoded, and a null URL is
    written as ``about:blank``.

    Files roll over after ``file_bytes`` of uncompressed records. Empty input writes no files, and
    other columns are ignored. If ``folder`` is already in use, a numeric suffix is appended.
    """
    folder = _create_output_folder(pages_df.sparkSession, folder)
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads_df = pages_df.select(
        "page_id", col("url").cast("binary"), payload.alias("payload")
    ).withColumn("digest", unhex(sha1("payload")))
    digest_counts_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .select("digest", struct("page_id", "url").alias("original"))
        .groupBy("digest")
        .agg(F.max("original").alias("original"), count("*").alias("copies"))
    )
    originals_df = materialize(
        digest_counts_df.where("copies > 1").drop("copies"), "originals"
    )
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (_format_page_record(date, **page) for page in _iter_rows(batches))
        for file_index, first in enumerate(records):
            path = f"{folder}/pages-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            with create_file(path) as file:
                for chunk in gzip_member(
                    _take_until_size(chain([first], records), file_bytes), level
                ):
                    file.write(chunk)
            yield pa.record_batch({"path": [path]})

    joined_df = lookup_join(payloads_df, originals_df, ["digest"])
    # Sort so that task retries are idempotent, writing the same bytes to the same file names.
    sorted_df = joined_df.sortWithinPartitions("page_id", "digest", "url")
    return materialize(sorted_df.mapInArrow(write_partition, "path string"), "archives")


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """List the ``path`` of each file in a folder or matching a glob, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .load(paths.require_exists(spark, pattern))
        .select("path")
    )


def normalise_archives(
    files_df: DataFrame, folder: str, level: int = 4
) -> NormalisedArchives:
    """Rewrite each gzipped archive at ``path`` with one member per record, and index it.

    Headers and content blocks are preserved byte for byte, regardless of the source's gzip member
    boundaries. For a corrupt source, complete records before the error are kept and the error is
    recorded in the manifest. Null and duplicate paths are ignored. If ``folder`` is already in use,
    a numeric suffix is appended.
    """
    folder = _create_output_folder(files_df.sparkSession, folder)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            yield pa.RecordBatch.from_pylist(
                [_normalise_archive(row["path"], folder, level)], MANIFEST_SCHEMA
            )

    # Each row represents a whole file, so partition by file count rather than by row size.
    sources_df = materialize(files_df.select("path").dropna().distinct(), "sources")
    num_partitions = min(max(sources_df.count(), 1), MAX_TASKS)
    partitioned_df = sources_df.repartitionByRange(num_partitions, "path")
    manifest_df = partitioned_df.mapInArrow(
        normalise_partition, from_arrow_schema(MANIFEST_SCHEMA)
    )
    return NormalisedArchives(folder, materialize(manifest_df, "manifest"))


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in a folder of normalised archives, with one row per record."""
    reader = spark.read.schema(INDEX_SCHEMA).option(
        "pathGlobFilter", f"*{INDEX_SUFFIX}"
    )
    return reader.json(paths.require_exists(spark, folder), mode="FAILFAST")


def read_records(
    index_df: DataFrame, folder: str, split_bytes: int = 2**20
) -> DataFrame:
    """Read the records referenced by ``index_df`` from the archives in ``folder``.

    Each row has ``fields`` keyed by lower-case name, the ``payload`` (the content block without any
    HTTP header) and a ``payload_digest`` computed from the bytes read. Files are distributed across
    tasks in splits of ``split_bytes``.
    """
    folder = paths.qualify_path(index_df.sparkSession, folder)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive, entries in groupby(
            _iter_rows(batches), lambda entry: entry["archive"]
        ):
            with open_file(f"{folder}/{archive}") as file:
                for entry in entries:
                    yield entry | _parse_member(
                        file.read_at(entry["length"], entry["offset"])
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = fetch_records(batches)
        for first in records:
            batch = _take_until_size(
                chain([first], records), BATCH_BYTES, _estimate_record_bytes
            )
            yield pa.RecordBatch.from_pylist(list(batch), RECORD_SCHEMA)

    return (
        index_df.select("archive", "offset", "length")
        .repartition(
            shuffle_partitions(index_df), "archive", floor(col("offset") / split_bytes)
        )
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))
    )


def resolve_pages(records_df: DataFrame) -> DataFrame:
    """Return one row per response or revisit record, with the size and digest of its full payload.

    A revisit takes these from the response it references, whose page ID is ``refers_to``; they are
    null if that response is missing. ``intact`` is true if the digest matches the declared digest.
    """
    fields = col("fields")
    pages_df = records_df.select(
        fields["warc-page-id"].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        "payload_digest",
        fields["warc-type"].alias("record_type"),
        coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
        fields["warc-payload-digest"].alias("declared"),
    )
    pages_df = materialize(
        pages_df.where(col("record_type").isin("response", "revisit")), "pages"
    )
    revisits_df = pages_df.where("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    responses_df = pages_df.where("record_type = 'response'")
    originals_df = responses_df.select(
        "response_id",
        col("page_id").alias("refers_to"),
        "payload_bytes",
        "payload_digest",
    ).dropDuplicates(["response_id"])
    resolved_df = lookup_join(revisits_df, originals_df, ["response_id"])
    digest_matches = concat(lit("sha1:"), "payload_digest").eqNullSafe(col("declared"))
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    combined_df = responses_df.unionByName(resolved_df, allowMissingColumns=True)
    return combined_df.select(*columns, digest_matches.alias("intact"))


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    folder = paths.qualify_path(spark, paths.find_unused_path(spark, folder))
    paths.make_folder(spark, folder)
    return folder


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _take_until_size(items: Iterator, limit: int, size_fn=len) -> Iterator:
    """Yield items until their cumulative size reaches ``limit``, leaving the rest unconsumed."""
    for item in items:
        yield item
        if (limit := limit - size_fn(item)) <= 0:
            return


def _estimate_record_bytes(record: dict) -> int:
    return len(record["payload"]) + 200 * len(record["fields"])


def _format_page_record(
    date: str,
    page_id: int | None,
    url: bytes | None,
    payload: bytes,
    digest: bytes,
    original: dict | None,
) -> bytes:
    def encode_url(url: bytes | None) -> str:
        return quote(url or b"about:blank", safe=URL_PUNCTUATION)

    def make_record_id(page_id: int | None, url: bytes | None) -> str:
        name = f"{date} {page_id} {encode_url(url)} {digest.hex()}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = original is not None and original["page_id"] != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": encode_url(url),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(**original)
        fields["WARC-Refers-To-Target-URI"] = encode_url(original["url"])
    return format_record(
        fields, HTTP_HEADER_TEMPLATE % len(payload) + (b"" if is_revisit else payload)
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    """Rewrite and index one archive. Output names and bytes are deterministic, for safe retries."""
    stem = (
        source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc").lstrip("._")
    )
    archive = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    manifest_row = {"source": source, "archive": archive, "records": 0, "damage": None}
    with (
        open_file(source) as source_file,
        create_file(f"{folder}/{archive}{INDEX_SUFFIX}") as index_file,
        create_file(f"{folder}/{archive}") as archive_file,
    ):
        try:
            for header, fields, block in split_records(
                gzip.GzipFile(fileobj=source_file, mode="rb")
            ):
                member = b"".join(
                    gzip_member(chain([header], block, [HEADER_TERMINATOR]), level)
                )
                entry = {
                    "archive": archive,
                    "offset": archive_file.tell(),
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                    "declared_digest": fields.get("warc-payload-digest"),
                }
                archive_file.write(member)
                index_file.write(f"{json.dumps(entry)}\n".encode())
                manifest_row["records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            manifest_row["damage"] = str(error)
    return manifest_row


def _parse_member(member: bytes) -> dict:
    _, fields, chunks = next(
        split_records(io.BytesIO(zlib.decompress(member, GZIP_WBITS)))
    )
    payload = b"".join(chunks)
    if fields.get("content-type", "").startswith("application/http"):
        payload = payload.partition(HEADER_TERMINATOR)[2]
    return {
        "fields": fields,
        "payload": payload,
        "payload_digest": sha1_base32(payload),
    }
