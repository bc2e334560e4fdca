import gzip
import hashlib
import io
import random
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from martwright.llm import warc
from martwright.llm.warc_format import compress_record, read_records, sha1_label
from tests.helpers import to_multiset, create_df, collect_tuples
from tests.llm.corpus import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)


def make_resource_record(block):
    headers = {"WARC-Type": "resource", "WARC-Payload-Digest": sha1_label(block)}
    return compress_record(headers, block, 6)


def corrupt_member(member, old, new):
    """Corrupt the contents of a gzip member while keeping the gzip encoding valid."""
    return gzip.compress(gzip.decompress(member).replace(old, new, 1))


def test_pages_round_trip_with_large_duplicates_stored_as_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "é" * 499 + "e"
    warc_framing = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    huge_html = random.Random(1).randbytes(1_500_000).hex()
    page_contents = [
        (1, large_html),
        (7, large_html),
        (7, large_html),
        (None, large_html),
        (2, small_html),
        (3, small_html),
    ]
    page_contents += [(4, None), (5, ""), (6, warc_framing), (8, huge_html)]
    urls = {1: None, 2: "http://example.org/é a\r\nWARC-Type: x"}
    rows = [
        (page_id, urls.get(page_id, "http://example.org/?a=%20"), html)
        for page_id, html in page_contents
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "payload", "sha", "original"
    ).repartition(3)
    folder = str(tmp_path / "crawl 1%")
    assert (
        sum(row.records for row in warc.write_archives(pages, folder, NOON).collect())
        == 10
    )

    records = warc.read_archives(warc.list_archives(spark, folder))
    payloads = [(page_id, (html or "").encode()) for page_id, html in page_contents]
    stored_payloads = [
        (page_id, b"" if page_id in (1, None) else payload)
        for page_id, payload in payloads
    ]
    assert to_multiset(records.select("page_id", "payload")) == to_multiset(
        stored_payloads
    )
    assert set(collect_tuples(records.select("url", "date"))) == {
        ("about:blank", "2024-05-01T12:00:00Z"),
        ("http://example.org/%C3%A9%20a%0D%0AWARC-Type:%20x", "2024-05-01T12:00:00Z"),
        ("http://example.org/?a=%20", "2024-05-01T12:00:00Z"),
    }
    resolved = warc.resolve_revisits(records)
    assert to_multiset(
        resolved.select(
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        )
    ) == to_multiset(
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (("revisit", 7) if page_id in (1, None) else ("response", None))
        for page_id, payload in payloads
    )


def test_writes_each_record_as_separate_gzip_member(spark, tmp_path):
    pages = create_df(
        spark, PAGES_SCHEMA, [(page_id, "u", f"<p>{page_id}") for page_id in range(5)]
    ).coalesce(1)
    warc.write_archives(pages, str(tmp_path / "out"), NOON)
    (archive,) = (tmp_path / "out").iterdir()
    data = archive.read_bytes()
    records = list(read_records(io.BytesIO(data)))
    assert len(records) == 5
    for page_id, record in enumerate(records):
        member = zlib.decompressobj(31).decompress(data[record.offset :])
        assert member.startswith(b"WARC/1.1\r\n") and member.endswith(
            b"<p>%d\r\n\r\n" % page_id
        )


def test_write_raises_if_output_directory_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        warc.write_archives(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), NOON)


def test_reads_records_incrementally():
    rng = random.Random(2)
    archive = io.BytesIO(
        b"".join(make_resource_record(rng.randbytes(100_000)) for _ in range(20))
    )
    assert next(read_records(archive, with_payloads=False)).payload_bytes == 100_000
    assert archive.tell() < 150_000


@pytest.mark.parametrize(
    ("old", "new", "damage"),
    [
        (b"second", b"sekond", "block does not match"),
        (
            sha1_label(b"second").encode(),
            sha1_label(b"other").encode(),
            "payload does not match",
        ),
        (b"sha1:", b"what:", "unreadable digest"),
        (b"Length: 6", b"Length: 5", "does not end"),
        (b"Length: 6", b"Length: 60", "shorter"),
        (b"Length: 6", b"Length: -6", "no valid Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "no WARC header"),
    ],
)
def test_reports_corrupt_record_and_reads_adjacent_records(old, new, damage):
    members = [
        make_resource_record(b"first"),
        corrupt_member(make_resource_record(b"second"), old, new),
        make_resource_record(b"third"),
    ]
    first, second, third = read_records(io.BytesIO(b"".join(members)))
    assert (first.payload, second.payload, third.payload) == (b"first", None, b"third")
    assert damage in second.damage and third.offset == len(members[0] + members[1])


def test_parses_sha256_digests_and_folded_headers():
    digest = hashlib.sha256(b"abc").hexdigest()
    header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nWARC-Block-Digest: SHA-256:{digest}\r\n"
    member = gzip.compress(f"{header}content-length: 3\r\n\r\nabc\r\n\r\n".encode())
    (record,) = read_records(io.BytesIO(member))
    assert record.headers["warc-type"] == "resource" and record.payload == b"abc"


def test_truncated_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(
        (make_resource_record(b"whole") + make_resource_record(b"cut"))[:-5]
    )
    (tmp_path / "empty.warc.gz").touch()
    archives = warc.list_archives(spark, str(tmp_path))
    with pytest.raises(PythonException, match="ends inside a gzip member"):
        warc.read_archives(archives).collect()
    intact, truncated = warc.read_archives(archives, strict=False).collect()
    assert intact.payload == b"whole" and "unreadable" in truncated.damage
