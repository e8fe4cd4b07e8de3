"""Tests for reading and writing WARC files, and for fixity audits of deliberately corrupted replicas."""

import gzip
import shutil
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from riskspark.llm.fixity import (
    LEAF_LEVEL,
    audit_replicas,
    build_merkle_tree,
    compare_merkle_trees,
    descend,
)
from riskspark.llm.warc import read_warc, iter_segments, write_warc
from riskspark.workspace import create_local_dataframe
from tests.llm.corpora import inject_task_failure, generate_text, to_multiset

CAPTURED_AT = datetime(2020, 2, 3, tzinfo=UTC)
PAGE_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (None, None, None),
    (-1, "", ""),
    (
        -2,
        "http://odd.example/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\0é",
    ),
    (-3, "http://long.example/", "<p>long</p>" * 1_600_000),
    *[(-4, "http://twice.example/", "<p>twice</p>")] * 2,
]
REGULAR_PAGES = [
    (page_id, f"http://site.example/{page_id}", generate_text(page_id, 900))
    for page_id in range(300)
]


def archive(spark, pages, output_dir, **options):
    pages_df = create_local_dataframe(spark, pages, PAGE_SCHEMA).withColumns(
        {"file": lit("extra"), "content": lit("extra")}
    )
    write_warc(
        inject_task_failure(pages_df.repartition(2)),
        str(output_dir),
        CAPTURED_AT,
        **options,
    )
    return output_dir


def read_segments(path):
    return list(iter_segments(memoryview(path.read_bytes())))


@pytest.fixture(scope="module")
def primary(spark, tmp_path_factory):
    return archive(
        spark,
        REGULAR_PAGES,
        tmp_path_factory.mktemp("archive") / "first copy",
        file_bytes=150_000,
    )


@pytest.fixture(scope="module")
def primary_tree(spark, primary):
    return build_merkle_tree(spark, str(primary))


@pytest.fixture
def replica(primary, tmp_path):
    return shutil.copytree(
        primary, tmp_path / "replica", ignore=shutil.ignore_patterns(".*")
    )


def collect_replica_findings(spark, primary_tree, replica):
    findings_df = compare_merkle_trees(
        primary_tree, build_merkle_tree(spark, str(replica))
    )
    return sorted(
        findings_df.select("file", "offset", "primary_state", "replica_state").collect()
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    output_dir = archive(spark, EDGE_CASE_PAGES, tmp_path / "odd", file_bytes=1)
    records = read_warc(spark, str(output_dir)).collect()
    assert all(record.intact for record in records)
    assert (
        len({record.headers["warc-record-id"] for record in records})
        == len(records)
        == 2 * len(EDGE_CASE_PAGES)
    )
    responses = [
        record for record in records if record.headers["warc-type"] == "response"
    ]
    assert to_multiset(
        (r.headers.get("page-id", "None"), r.payload.decode()) for r in responses
    ) == to_multiset((str(page_id), html or "") for page_id, _, html in EDGE_CASE_PAGES)
    target_uris = {record.headers["warc-target-uri"] for record in responses}
    assert target_uris > {"about:blank", "http://odd.example/a%20b%0D%0AWARC-Type:%20x"}
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in output_dir.glob("[!.]*")
    )


def test_identical_replicas_short_circuit_at_merkle_root(spark, primary_tree, replica):
    replica_tree = build_merkle_tree(spark, str(replica))
    assert list(descend(primary_tree, replica_tree)) == []
    assert compare_merkle_trees(primary_tree, replica_tree).collect() == []


def test_single_bit_flip_is_located_along_one_merkle_branch(
    spark, primary_tree, replica
):
    path = min(replica.iterdir())
    segment = read_segments(path)[40]
    content = bytearray(path.read_bytes())
    content[segment.offset + segment.length // 2] ^= 1
    path.write_bytes(content)
    replica_tree = build_merkle_tree(spark, str(replica))
    assert [level.count() for level in descend(primary_tree, replica_tree)] == [2] * (
        LEAF_LEVEL + 1
    )
    id_and_uri = segment.headers["warc-record-id"], segment.headers["warc-target-uri"]
    findings = compare_merkle_trees(replica_tree, primary_tree).collect()
    assert findings == [(path.name, *segment[:2], *id_and_uri, "corrupt", "intact")]


def test_detects_emptied_truncated_shifted_and_altered_files(
    spark, primary, primary_tree, replica
):
    emptied, truncated, shifted, altered = sorted(replica.iterdir())[:4]
    segments = {path: read_segments(path) for path in (emptied, truncated, shifted)}
    emptied.write_bytes(b"")
    truncated.write_bytes(truncated.read_bytes()[: segments[truncated][-2].offset + 9])
    last_offset = segments[shifted][-1].offset
    shifted.write_bytes(
        shifted.read_bytes()[:last_offset] + b"xyz" + shifted.read_bytes()[last_offset:]
    )
    # The gzip header timestamp is not covered by any checksum.
    altered.write_bytes(altered.read_bytes()[:4] + b"\1" + altered.read_bytes()[5:])
    assert collect_replica_findings(spark, primary_tree, replica) == [
        *(
            (emptied.name, segment.offset, "intact", "absent")
            for segment in segments[emptied]
        ),
        (truncated.name, segments[truncated][-2].offset, "intact", "corrupt"),
        (truncated.name, segments[truncated][-1].offset, "intact", "absent"),
        (shifted.name, last_offset, "moved", "corrupt"),
        (shifted.name, last_offset + 3, "absent", "moved"),
        (altered.name, 0, "intact", "intact"),
    ]


def test_reads_uncompressed_files_and_verifies_digests(primary):
    path = min(primary.glob("*.warc.gz"))
    uncompressed = bytearray(gzip.decompress(path.read_bytes()))
    segments = list(iter_segments(memoryview(uncompressed)))
    assert [segment[2:] for segment in segments] == [
        segment[2:] for segment in read_segments(path)
    ]
    uncompressed[segments[3].offset + segments[3].length - 10] ^= 1
    uncompressed[segments[5].offset] ^= 1
    assert [
        segment[:2]
        for segment in iter_segments(memoryview(uncompressed))
        if not segment.intact
    ] == [segments[3][:2], segments[5][:2]]


def test_empty_archives_match_and_existing_directory_is_not_overwritten(
    spark, tmp_path
):
    primary_dir, replica_dir = (
        str(archive(spark, [], tmp_path / name)) for name in ("one", "other")
    )
    assert audit_replicas(spark, primary_dir, replica_dir).collect() == []
    with pytest.raises(FileExistsError):
        archive(spark, [], primary_dir)
