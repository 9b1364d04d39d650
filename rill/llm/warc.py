"""Web archives (WARC 1.1) written from pages and read back as rows of payload chunks.

A record never has to fit in memory as a whole when archives are read: each row holds one
chunk of a payload with its number, the bytes so far and the digest so far, so the last row
of a record has the payload's length and digest. Records compress one by one, as web archive
readers expect.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.session import materialize, run_dir, prepare_workers

CHUNK = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_LINE_BREAKS = re.compile(r"[\r\n]+")
_ROWS = {
    "archive": pa.string(), "record_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "target_uri": pa.string(),
    "chunk_no": pa.int64(), "is_last": pa.bool_(), "bytes_so_far": pa.int64(), "digest_so_far": pa.string(), "chunk": pa.binary(),
}
_CHUNK_ROWS = (
    "archive string, record_id string, record_type string, refers_to string, target_uri string, chunk_no long, "
    "is_last boolean, bytes_so_far long, digest_so_far string, chunk binary"
)


def write_archives(
    pages: DataFrame, id_col: str = "page_id", uri_col: str = "url", payload_col: str = "html", least_revisit: int = 100, folder: str | None = None
) -> DataFrame:
    """Writes one record per page and returns the archives' paths, one row each.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with the
    smallest id is a response, and the others are revisit records that refer to it. A null
    payload is empty; a page without an id is always a response. ``folder`` is on a shared
    file system (default: a new one beside the session's checkpoints).

    An archive counts only once its task has ended well: files of failed attempts keep names
    of their own and are not in the result.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder or run_dir(spark, "warc"))
    # With its file system, which executors would otherwise take for their own disks.
    folder = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    source = pages.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"))
    source = source.withColumn("digest", F.sha2("payload", 256))
    keys = source.where(F.octet_length("payload") >= least_revisit).select("id", "digest")
    firsts = keys.groupBy("digest").agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(firsts, "digest").where("id != first_id").select("id", "digest", "first_id").distinct()
    records = source.join(revisits, ["id", "digest"], "left").select("id", "uri", "digest", "first_id", "payload")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, uri, digest, first_id, body in zip(*batch.columns):
                    _write_record(out, page_id.as_py(), uri.as_py(), digest.as_py(), first_id.as_py(), memoryview(body.as_buffer()))
        yield pa.record_batch([pa.array([f"{folder}/{name}"])], names=["archive"])

    return materialize(records.mapInArrow(write, "archive string"), "warc")


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _write_record(out, page_id: int | None, uri: str | None, digest: str, first_id: int | None, body: memoryview) -> None:
    """One compressed record; a revisit has the headers of the response, but no payload."""
    revisit = first_id is not None
    headers = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {_LINE_BREAKS.sub('', uri or '')}", f"WARC-Payload-Digest: sha256:{digest}", f"WARC-Payload-Length: {len(body)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(_HTTP) + (0 if revisit else len(body))}",
    ]
    if revisit:
        headers += [f"WARC-Refers-To: {_urn(first_id)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    press = zlib.compressobj(4, wbits=31)
    out.write(press.compress("\r\n".join([*headers, "", ""]).encode() + _HTTP))
    for start in range(0, 0 if revisit else len(body), CHUNK):
        out.write(press.compress(body[start : start + CHUNK]))
    out.write(press.compress(b"\r\n\r\n") + press.flush())


def _headers(file) -> dict[str, str]:
    """Header lines up to an empty one, by lower-case name; the first line is under ''."""
    out: dict[str, str] = {}
    for line in iter(lambda: file.readline().rstrip(b"\r\n").decode("utf-8", "replace"), ""):
        name, colon, value = line.partition(":")
        out["" if not out else name.lower()] = value.strip() if out and colon else line
    return out


def read_archives(archives: DataFrame, with_chunks: bool = True) -> DataFrame:
    """The records of the archives named in column ``archive``, one row per payload chunk.

    The last chunk of a record has ``is_last``; an empty payload has one empty chunk. For
    revisits, length and digest are those that the record states. Without ``with_chunks``,
    only the last row of each record is returned, and without its bytes.
    """
    prepare_workers(archives.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("archive").to_pylist():
                store, path = fs.FileSystem.from_uri(archive) if "://" in archive or archive.startswith("file:") else (fs.LocalFileSystem(), archive)
                with store.open_input_stream(path, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    rows, held = [], 0
                    for row in _chunks(file):
                        if with_chunks or row[5]:
                            rows.append((archive, *(row if with_chunks else (*row[:-1], None))))
                            held += len(row[-1]) if with_chunks else 100
                        if held >= 8 * CHUNK:
                            yield _batch(rows)
                            rows, held = [], 0
                    yield _batch(rows)

    tasks = max(1, archives.count())  # a given number, so that these few rows are not put together again
    return archives.select("archive").repartition(tasks).mapInArrow(read, _CHUNK_ROWS)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(_ROWS)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _ROWS.values())], names=list(_ROWS))


def _chunks(file) -> Iterator[tuple]:
    """The rows of one archive without its name, read in pieces of at most ``CHUNK`` bytes."""
    while True:
        headers = _headers(file)
        if not headers:
            return
        left = int(headers["content-length"])
        if "application/http" in headers.get("content-type", ""):
            while left > 0:
                line = file.readline(left)
                left -= len(line)
                if not line.strip(b"\r\n"):
                    break
        same = (headers["warc-record-id"], headers["warc-type"], headers.get("warc-refers-to"), headers.get("warc-target-uri"))
        if headers["warc-type"] == "revisit":
            digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
            yield (*same, 0, True, int(headers.get("warc-payload-length", 0)), digest, b"")
            file.read(left)
        else:
            digest, number, total = hashlib.sha256(), 0, 0
            while number == 0 or left > 0:
                chunk = file.read(min(left, CHUNK))
                if len(chunk) < min(left, CHUNK):
                    raise EOFError(f"record {same[0]} ends early")
                left, total = left - len(chunk), total + len(chunk)
                digest.update(chunk)
                yield (*same, number, left == 0, total, digest.hexdigest(), chunk)
                number += 1
        file.read(4)  # the empty lines after a record
