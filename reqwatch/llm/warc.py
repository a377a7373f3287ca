"""Read and write WARC archives of web pages, one stream per task and one record at a time.

Tasks open files through Arrow, so archives can be stored on a mounted file system, HDFS, S3 or GCS.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from reqwatch.llm.tasks import file_system
from reqwatch.llm.text import or_empty
from reqwatch.llm.warc_format import CorruptRecordError, encode_record, read_records
from reqwatch.operators.lookups import broadcast_if_small
from reqwatch.sources.files import HadoopFileSystem
from reqwatch.sources.scratch import materialize

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 8 * 2**20
_RECORD = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "size": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 2**30,
    level: int = 4,
) -> DataFrame:
    """Write one record per page to an empty ``folder`` and return a manifest (``path``, ``records``, ``bytes``).

    The payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest ``page_id`` (nulls last, ties broken by URL) is stored as a response and
    the rest as revisit records. Duplicate rows produce records of the same type. A null URL becomes ``about:blank``,
    extra columns are ignored, and empty input writes no files. The ``Page-ID``, ``Refers-To-Page-ID`` and
    ``Payload-Length`` headers link records to the source table.
    """
    fs = HadoopFileSystem(pages.sparkSession, folder)
    if fs.names(folder):
        raise FileExistsError(folder)
    payload = or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "url"))
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            first["page_id"].alias("original_id"),
            first["url"].alias("original_url"),
        )
        .where(F.col("copies") > 1)
    )
    records = hashed_pages.join(
        broadcast_if_small(materialize(originals, "originals")), "digest", "left"
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_partition, fs.qualified(folder), date, archive_bytes, level
    )
    manifest_schema = "path string, records long, bytes long"
    # Rename files to their final paths only after Spark has committed one attempt per task.
    staged_files = materialize(
        records.mapInArrow(write_partition, manifest_schema), "open-archives"
    )
    return materialize(
        staged_files.mapInArrow(_close_archives, manifest_schema), "archives"
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path`` of each archive under ``folder``."""
    archives = spark.read.load(
        folder,
        format="binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    return archives.select("path")


def read_archives(archives: DataFrame, skip_damage: bool = False) -> DataFrame:
    """Read records (``offset``, ``size``, ``headers``, ``payload``, ``error``) from the files listed in ``path``.

    Header names are lowercased and HTTP headers are stripped from payloads. Framing and digests are verified. A corrupt
    record fails the job; with ``skip_damage`` it produces a row with an ``error`` instead, and reading continues.
    """
    num_partitions = max(1, archives.count())
    paths = archives.select("path").repartitionByRange(num_partitions, "path")
    return paths.mapInArrow(
        partial(_read_partition, skip_damage), from_arrow_schema(_RECORD)
    )


def header(name: str) -> Column:
    """Return a header value from the output of ``read_archives``, or null if it is missing."""
    return F.try_element_at("headers", F.lit(name.lower()))


def restore_pages(records: DataFrame) -> DataFrame:
    """Restore ``page_id``, ``url`` and ``html`` from valid responses and revisits; orphaned revisits have null HTML."""
    valid_records = records.where(
        F.col("error").isNull() & header("WARC-Type").isin("response", "revisit")
    )
    pages = materialize(
        valid_records.select(
            header("Page-ID").try_cast("long").alias("page_id"),
            header("WARC-Target-URI").alias("url"),
            F.make_valid_utf8(F.col("payload").cast("string")).alias("html"),
            header("WARC-Payload-Digest").alias("digest"),
            (header("WARC-Type") == "revisit").alias("is_revisit"),
        ),
        "records",
    )
    responses = pages.where(~F.col("is_revisit"))
    revisits = pages.where("is_revisit").drop("html")
    originals = responses.join(
        materialize(revisits.select("digest").distinct(), "revisited"), "digest", "semi"
    )
    # Frequently revisited payloads skew the join. Spark splits it only if both sides come directly from a shuffle.
    payloads = materialize(
        originals.select("digest", "html").dropDuplicates(["digest"]),
        "revisited-payloads",
    )
    resolved_revisits = revisits.join(payloads, "digest", "left")
    return responses.unionByName(resolved_revisits).select("page_id", "url", "html")


def _write_partition(
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    fs, root = file_system(folder)
    fs.create_dir(root)
    pages = (page for batch in batches for page in batch.to_pylist())
    members = (encode_record(*_build_page_record(page, date), level) for page in pages)
    for first_member in members:
        name = (
            f"part-{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.gz.open"
        )
        with fs.open_output_stream(f"{root}/{name}", buffer_size=2**20) as archive:
            records = bytes_written = 0
            for member in chain([first_member], members):
                records, bytes_written = records + 1, bytes_written + archive.write(
                    member
                )
                if bytes_written >= archive_bytes:
                    break
        yield pa.record_batch(
            {
                "path": [f"{folder}/{name}"],
                "records": [records],
                "bytes": [bytes_written],
            }
        )


def _close_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        final_uris = [uri.removesuffix(".open") for uri in batch["path"].to_pylist()]
        for fs, path in map(file_system, final_uris):
            if not fs.get_file_info(path).is_file:
                fs.move(f"{path}.open", path)
        yield batch.set_column(0, "path", pa.array(final_uris, pa.string()))


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    page_key = (page["page_id"], page["url"])
    original_key = (page["original_id"], page["original_url"])
    is_revisit = page["copies"] is not None and page_key != original_key
    original_record_id = (
        uuid.uuid5(uuid.NAMESPACE_URL, f"{date} {page['digest']}").urn
        if page["copies"]
        else None
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{original_record_id if page_key == original_key else uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
        "Payload-Length": len(page["payload"]),
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_headers %= len(page["payload"])
    if not is_revisit:
        return headers, http_headers + page["payload"]
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{original_record_id}>",
        "WARC-Refers-To-Target-URI": _escape_url(page["original_url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": page["original_id"],
    }
    return headers | revisit_headers, http_headers


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _read_partition(
    skip_damage: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        fs, path = file_system(uri)
        with fs.open_input_file(path) as stream:
            for record in read_records(stream):
                if record.error and not skip_damage:
                    raise CorruptRecordError(
                        f"{uri} at byte {record.offset}: {record.error}"
                    )
                rows.append({"path": uri, **record._asdict()})
                buffered_bytes += record.size + len(record.payload or b"")
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD)
