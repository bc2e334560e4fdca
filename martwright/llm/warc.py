"""Read and write web pages as WARC archives, one file per task.

Tasks stream the files through Arrow's file systems (local, HDFS, S3, GCS), so an archive is never
held in memory.
"""

import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from martwright.llm.batches import Batches, map_batches
from martwright.llm.tables import stored
from martwright.llm.warc_format import compress_record, read_records, sha1_label
from martwright.operators.relational import skew_join
from martwright.storage import Storage

# The standard WARC profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "page_id": "warc-page-id",
}
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(_HEADER_COLUMNS, pa.string()),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "damage": pa.string(),
    }
)
_BATCH_ROWS, _BATCH_BYTES = 2_000, 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compression_level: int = 4,
) -> DataFrame:
    """Write one WARC record per row (`page_id`, `url`, `html`) to a new folder.

    Returns each `archive` with its number of `records`. The payload is the UTF-8 encoded HTML, or
    empty if that is null. Identical payloads of at least `min_revisit_bytes` are deduplicated: the
    largest `page_id` gets a response record and the other pages get revisit records. Rows tied for
    the largest id are all responses, and null ids sort lowest. Other columns are ignored.

    Each task writes a temporary file and renames it once complete, so a retry leaves no partial
    archive.
    """
    storage = Storage(pages.sparkSession)
    if storage.exists(folder):
        raise FileExistsError(f"Archives need a new folder, but {folder} exists")
    output_uri = storage.absolute(folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Batches) -> Batches:
        rows = (row for batch in batches for row in batch.to_pylist())
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _locate(output_uri)
        fs.create_dir(path)
        temp_name = f"_{uuid.uuid4().hex}"
        final_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        record_count = 0
        with fs.open_output_stream(
            f"{path}/{temp_name}", None, buffer_size=1 << 20
        ) as archive:
            for row in chain([first_row], rows):
                archive.write(
                    compress_record(*_page_record(date, **row), compression_level)
                )
                record_count += 1
        fs.move(f"{path}/{temp_name}", f"{path}/{final_name}")
        yield pa.record_batch(
            {"archive": [f"{output_uri}/{final_name}"], "records": [record_count]}
        )

    pages_with_targets = _with_revisit_targets(pages, min_revisit_bytes)
    return stored(
        map_batches(pages_with_targets, write_partition, "archive string, records long")
    )


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the `.warc.gz` files in a folder as an `archive` column of paths."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load(folder, pathGlobFilter="*.warc.gz").selectExpr("path AS archive")


def read_archives(
    archives: DataFrame, with_payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the files in the `archive` column into one row per record, verifying both digests.

    `payload_digest` is hex-encoded. `payload_bytes` and `payload` describe the record's own
    payload, which is empty for a revisit. A corrupt record fails the job if `strict`; otherwise it
    is returned with the error in `damage`. Paths are deduplicated and null paths are skipped.
    """

    def read_partition(batches: Batches) -> Batches:
        rows, buffered_bytes = [], 0
        for path in (
            path for batch in batches for path in batch["archive"].to_pylist()
        ):
            for row in _record_rows(path, with_payloads):
                if strict and row["damage"]:
                    raise ValueError(f"{path}, byte {row['offset']}: {row['damage']}")
                rows.append(row)
                buffered_bytes += len(row["payload"] or b"")
                if len(rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    paths = archives.select("archive").dropna().distinct()
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "archive")
    records = partitioned_paths.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response to get `payload_bytes`, and `page_id` as `refers_to`.

    Both are null if the response is missing from `records`. The `payload` column is dropped.
    """
    metadata = stored(records.drop("payload"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        metadata.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"), "payload_digest")
        .agg(
            F.max("payload_bytes").alias("payload_bytes"),
            F.max("page_id").alias("refers_to"),
        )
    )
    revisits = metadata.where(is_revisit).drop("payload_bytes")
    resolved = skew_join(revisits, responses, ["refers_to_record", "payload_digest"])
    return metadata.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _with_revisit_targets(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return the pages with the id of the `original` page that each one duplicates, if any.

    Duplicates are detected by digest alone. The digest table is materialized so that Spark knows
    its size and shuffles the pages only if it is too large to broadcast.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_pages = pages.select("page_id", "url", payload.alias("payload"))
    hashed_pages = hashed_pages.withColumn("sha", F.sha1("payload"))
    duplicates = stored(
        hashed_pages.where(F.length("payload") >= min_bytes)
        .groupBy("sha")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = F.nullif(F.col("original"), F.col("page_id")).alias("original")
    return skew_join(hashed_pages, duplicates, "sha").select(
        "page_id", "url", "payload", original
    )


def _page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build a page's WARC headers and block, deriving the record id from its page id and payload."""
    digest = sha1_label(payload)

    def make_record_id(record_page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{record_page_id} {digest}').urn}>"

    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["WARC-Page-ID"] = str(page_id)
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return headers, http_header + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
    }
    return headers | revisit_headers | {"WARC-Truncated": "length"}, http_header


def _record_rows(archive: str, with_payloads: bool) -> Iterator[dict]:
    fs, path = _locate(archive)
    with fs.open_input_stream(path, None, buffer_size=1 << 20) as stream:
        for record in read_records(stream, with_payloads):
            headers = {
                column: record.headers.get(name)
                for column, name in _HEADER_COLUMNS.items()
            }
            yield {"archive": archive, **headers, **vars(record)}


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow file system and path.

    Hadoop leaves URI paths unescaped, but Arrow expects them percent-encoded.
    """
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))
