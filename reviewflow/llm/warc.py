"""Write pages to WARC archives with an index, and read records back by byte range.

Each record is a gzip member of its own, so any of them can be read alone. The index has
the file, offset, length, URL and digest of every record. Reads sort the wanted records by
place and fetch neighbours together. Archives may lie in any store that pyarrow reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewflow.llm.tables import read, stored
from reviewflow.session import fresh_dir

INDEX = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
         "payload_digest string, file string, offset long, length long")
RESULT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
GAP_BYTES = 1 << 16
READ_BYTES = 8 << 20
# Archives are read back by one task for so many bytes, or by one a file if there are fewer files.
TASK_BYTES = 4 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Pages come without a time of capture.
DATE = "1970-01-01T00:00:00Z"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, revisit: bool) -> bytes:
    """One record; a revisit has no payload of its own but names the page whose payload is equal."""
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", DATE), ("WARC-Target-URI", None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Profile", REVISIT if revisit else None),
        ("WARC-Refers-To", f"<urn:page:{refers_to}>" if revisit else None),
        ("X-Payload-Length", str(len(payload)) if revisit else None), ("Content-Type", "text/html; charset=utf-8"),
        ("Content-Length", str(0 if revisit else len(payload)))]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + (b"" if revisit else payload) + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The result row of a record; a response's size and digest are taken from its payload anew."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(value) if (value := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    payload = rest[:int(fields["Content-Length"])]
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and sha1(payload) != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": number("X-Payload-Length") if revisit else len(payload),
            "payload_digest": digest, "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "url": fields.get("WARC-Target-URI")}


def frame_of(rows: list[tuple], schema: str) -> pd.DataFrame:
    """A frame with the columns of ``schema``, whole numbers kept exact beside nulls."""
    fields = [field.split() for field in schema.split(", ")]
    return pd.DataFrame({name: pd.array(values, "Int64") if kind == "long" else pd.Series(values, dtype=object)
                         for (name, kind), values in zip(fields, zip(*rows))})


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) under ``folder``; returns the index.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is a response and the others revisit it. A null html is an empty payload; rows
    that repeat the smallest page_id are responses too. A page without an id revisits its
    equals that have one. Each attempt of a task writes a new file and the index names only
    those of tasks that ended, so a lost executor harms nothing.
    """
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", body.alias("payload"), F.unhex(F.sha1(body)).alias("digest"))
    firsts = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    rows = rows.join(firsts, "digest").withColumn("refers_to", F.when(
        F.octet_length("payload") >= least_bytes, F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        name, offset = f"{path}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                index = []
                for row in batch.itertuples(index=False):
                    page_id, refers_to = (None if id is None else int(id) for id in (row.page_id, row.refers_to))
                    payload, digest = bytes(row.payload), base64.b32encode(row.digest).decode()
                    revisit = refers_to is not None
                    member = gzip.compress(record(page_id, row.url, payload, digest, refers_to, revisit), 4, mtime=0)
                    out.write(member)
                    index.append((page_id, row.url, "revisit" if revisit else "response", refers_to, len(payload), digest,
                                  name, offset, len(member)))
                    offset += len(member)
                yield frame_of(index, INDEX)

    # Ids go as text, as pandas would round large ones where others are null.
    ids = [F.col(name).cast("string").alias(name) for name in ("page_id", "refers_to")]
    return stored(rows.select(*ids, "url", "payload", "digest").mapInPandas(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` (file, offset, length) selects, read back from the archives under ``folder``.

    Records of a file that lie within ``GAP_BYTES`` of each other are read together, up to
    ``READ_BYTES`` at a time.
    """
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            file, end = batch["file"].to_numpy(), (batch["offset"] + batch["length"]).to_numpy()
            start, first = batch["offset"].to_numpy(), 0
            for i in range(1, len(batch) + 1):
                if i < len(batch) and file[i] == file[first] and start[i] - end[i - 1] <= GAP_BYTES and end[i] - start[first] <= READ_BYTES:
                    continue
                with store.open_input_file(file[first]) as source:
                    data = source.read_at(int(end[i - 1] - start[first]), int(start[first]))
                found = [parsed(gzip.decompress(data[start[k] - start[first]:end[k] - start[first]])) for k in range(first, i)]
                yield frame_of([tuple(row.values()) for row in found], RESULT)
                first = i

    places = index.select("file", "offset", "length")
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    return places.repartition(tasks, "file").sortWithinPartitions("file", "offset").mapInPandas(fetch, RESULT)


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages in the shared folder and read every record back."""
    folder = fresh_dir(spark, "warc")
    return read_records(write_archives(read(spark, base, "pages"), folder), folder)
