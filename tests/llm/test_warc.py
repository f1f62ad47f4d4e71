"""Test that WARC archives round-trip exactly and indexed gzip members decompress independently."""

import base64
import gzip
import hashlib
import json
import random
from pathlib import Path

from pyspark.sql.functions import coalesce, col, lit

from millrace.llm import queries, warc
from millrace.llm.tables import table
from tests.brute_force import read_table
from tests.compare import assert_rows, collect_rows


def build_warc_record(record_id: int, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:{record_id}>\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


def read_gzip_members(folder: str, archive_name: str) -> list[bytes]:
    path = Path(folder.removeprefix("file:"), archive_name)
    index_entries = map(
        json.loads, Path(f"{path}{warc.INDEX_SUFFIX}").read_text().splitlines()
    )
    content = path.read_bytes()
    members = [content[entry["offset"] :][: entry["length"]] for entry in index_entries]
    assert b"".join(members) == content
    return [gzip.decompress(member) for member in members]


def test_pages_round_trip_as_response_and_revisit_records(spark, corpus):
    rows = read_table(corpus, "pages")
    pages = [(page["page_id"], (page["html"] or "").encode()) for page in rows]
    expected = []
    for page_id, payload in pages:
        matching_ids = [
            other_id
            for other_id, content in pages
            if content == payload and other_id is not None
        ]
        response_id = max(matching_ids, default=None)
        type_and_reference = (
            ("response", None) if page_id == response_id else ("revisit", response_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_reference, True))
    assert_rows(queries.archived_pages(spark, corpus), expected)


def test_payloads_round_trip_and_small_payloads_are_not_deduplicated(
    spark, odd_corpus, folder
):
    pages_df = table(spark, odd_corpus, "pages").withColumn("digest", lit("its own"))
    files_df = warc.write_archives(
        pages_df, folder, queries.CAPTURE_TIME, 10**6, file_bytes=2_000
    )
    assert files_df.count() > 2
    indexed_dir = warc.normalise_archives(files_df, f"{folder}/with space").folder
    records_df = warc.read_records(
        warc.read_index(spark, indexed_dir), indexed_dir, split_bytes=500
    )
    page_id = col("fields")["warc-page-id"].cast("long")
    actual_df = records_df.select(page_id, col("payload").cast("string"))
    assert_rows(actual_df, pages_df.select("page_id", coalesce("html", lit(""))))


def test_normalising_external_archives_preserves_bytes_and_reports_corruption(
    spark, folder
):
    large_payload = random.Random(1).randbytes(3 * 2**20)
    records = [
        build_warc_record(1, b""),
        build_warc_record(2, build_warc_record(9, b"an archive in a block")),
        build_warc_record(3, large_payload),
    ]
    archive_bytes = b"".join(records)
    # The last three files are intentionally corrupt.
    sources = {
        "whole": (gzip.compress(archive_bytes, 1), 3, False),
        "divided anyhow": (
            gzip.compress(archive_bytes[:70]) + gzip.compress(archive_bytes[70:], 1),
            3,
            False,
        ),
        "empty": (gzip.compress(b""), 0, False),
        "cut": (gzip.compress(archive_bytes, 1)[: 2**20], 2, True),
        "junk": (gzip.compress(records[0] + b"junk\r\n"), 1, True),
        "plain": (records[0], 0, True),
    }
    for name, (content, _, _) in sources.items():
        Path(folder, f"{name}.warc.gz").write_bytes(content)
    files_df = warc.list_archives(spark, f"{folder}/*.gz")
    result = warc.normalise_archives(files_df.union(files_df), f"{folder}/indexed")
    manifest = collect_rows(result.manifest)
    assert len(manifest) == len(result.manifest.inputFiles()) == len(sources)
    for source, archive_name, record_count, error in manifest:
        assert (record_count, error is not None) == sources[
            Path(source).name.split(".")[0]
        ][1:]
        assert read_gzip_members(result.folder, archive_name) == records[:record_count]
    filtered_index_df = warc.read_index(spark, result.folder).filter(
        "record_id = '<urn:x:3>'"
    )
    assert (
        collect_rows(
            warc.read_records(filtered_index_df, result.folder).select("payload")
        )
        == [(large_payload,)] * 2
    )


def test_deduplicates_and_resolves_skewed_payloads(spark, folder, no_broadcast):
    html_expr = "if(id % 3 = 0, 'the same', string(id)) AS html"
    pages_df = spark.range(6_000).selectExpr(
        "id AS page_id", "'http://a/' AS url", html_expr
    )
    files_df = warc.write_archives(pages_df, f"{folder}/whole", queries.CAPTURE_TIME)
    indexed_dir = warc.normalise_archives(files_df, f"{folder}/indexed").folder
    resolved_df = warc.resolve_pages(
        warc.read_records(warc.read_index(spark, indexed_dir), indexed_dir)
    )
    counts_df = resolved_df.groupBy("record_type", "refers_to", "intact").count()
    assert_rows(
        counts_df, [("response", None, True, 4_001), ("revisit", 5_997, True, 1_999)]
    )
