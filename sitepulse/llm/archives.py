"""Web archives in seekable Zstandard bundles: writing pages, and reading single records back."""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.session import cut_lineage, new_run_id, warehouse_root
from sitepulse.sources.raw import read_table

#: Bytes of records that one frame holds; a larger record has a frame of its own.
FRAME_BYTES = 1 << 20
#: Payloads below this size are stored again rather than referred to.
LEAST_SHARED = 100
INDEX = "file string, frame_start long, frame_bytes long, record_start long, record_bytes long"
# Zstandard's seekable format: a skippable frame with the sizes of all frames, and a footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder that all executors share."""
    if folder.startswith("file:"):
        folder = "/" + folder[5:].lstrip("/")
    return fs.FileSystem.from_uri(folder)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, when: str) -> bytes:
    """One WARC record; a revisit keeps the headers of its response, not the payload."""
    revisit = refers_to is not None
    name = lambda i: f"<urn:page:{i}:{digest[:16]}>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    head = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": name(page_id), "WARC-Date": when,
            "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe="!#$%&'()*+,/:;=?@[]~"), "WARC-Payload-Digest": f"sha256:{digest}"}
    if revisit:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": name(refers_to)}
    head |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return "".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in head.items()), "\r\n"]).encode() + block + b"\r\n\r\n"


class Bundle:
    """A file of independent Zstandard frames, with a table of their sizes at its end."""

    def __init__(self, folder: str):
        store, path = _store(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.out = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.frames: list[tuple[int, int]] = []
        self.at = 0

    def add(self, records: list[bytes]) -> list[tuple[int, int, int, int]]:
        """Write a frame; where each record lies: frame start and size, record start in the frame and size."""
        data = b"".join(records)
        frame = zstandard.ZstdCompressor(level=3).compress(data)
        self.out.write(frame)
        self.frames.append((len(frame), len(data)))
        places, start = [], 0
        for x in records:
            places.append((self.at, len(frame), start, len(x)))
            start += len(x)
        self.at += len(frame)
        return places

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *x) for x in self.frames) + struct.pack("<IBI", len(self.frames), 0, _SEEKABLE)
        self.out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.out.close()


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """Compressed and plain size of every frame of a bundle, from its end."""
    count, _, magic = struct.unpack("<IBI", data[-9:])
    if magic != _SEEKABLE:
        raise ValueError("no seek table at the end")
    return list(struct.iter_unpack("<II", data[-9 - 8 * count:-9]))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page into bundles in ``folder``; returns where each lies.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    page_id is stored, the others refer to it. Each task writes bundles of its
    own; the returned index (page_id and the columns of ``INDEX``) is stored, so
    bundles are written once, and a file that a lost task left is never referred to.

    A null html is an empty payload, a null url gets the page's own name. Rows
    that repeat the smallest id are stored again. Pages with a null id refer to one
    with an id, or are stored if there is none.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select("page_id", "url", html.alias("payload"), F.sha2(html, 256).alias("digest"))
    firsts = cut_lineage(own.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                         .where("n > 1 and refers_to is not null").drop("n"))
    later = own.select("page_id", "digest").join(firsts, "digest").where("not page_id <=> refers_to").distinct().withColumnRenamed("page_id", "later_id")
    own = own.join(later.withColumnRenamed("digest", "later_digest"), F.col("page_id").eqNullSafe(F.col("later_id")) & (F.col("digest") == F.col("later_digest")), "left")
    when = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            waiting, ids, size = [], [], 0
            for i, row in enumerate(batch.to_pylist()):
                bundle = bundle or Bundle(folder)
                waiting.append(record(row["page_id"], row["url"], row["payload"], row["digest"], row["refers_to"], when))
                ids.append(row["page_id"])
                size += len(waiting[-1])
                if size >= FRAME_BYTES or i + 1 == batch.num_rows:
                    places = list(zip(*bundle.add(waiting), strict=True))
                    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array([bundle.name] * len(ids)), *(pa.array(x, pa.int64()) for x in places)],
                                                     ["page_id", "file", "frame_start", "frame_bytes", "record_start", "record_bytes"])
                    waiting, ids, size = [], [], 0
        if bundle:
            bundle.close()

    rows = own.select(F.col("page_id").cast("long").alias("page_id"), "url", "payload", "digest", "refers_to")
    return cut_lineage(rows.mapInArrow(write, f"page_id long, {INDEX}"))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Read the indexed records: page_id, record_type, payload_digest, payload_bytes, refers_to, payload (null for revisits)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            frame_of = lambda r: (r["file"], r["frame_start"], r["frame_bytes"])
            for (name, start, size), rows in groupby(batch.to_pylist(), frame_of):
                with store.open_input_file(f"{path}/{name}") as file:
                    frame = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                out = []
                for r in rows:
                    head, _, block = frame[r["record_start"]:r["record_start"] + r["record_bytes"] - 4].partition(b"\r\n\r\n")
                    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                    http, _, payload = block.partition(b"\r\n\r\n")
                    refers = fields.get("WARC-Refers-To")
                    out.append({"page_id": r["page_id"], "record_type": fields["WARC-Type"], "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                                "payload_bytes": int(http.rpartition(b": ")[2]), "refers_to": int(refers.split(":")[2]) if refers else None, "payload": None if refers else payload})
                yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
    return index.mapInArrow(read, "page_id long, record_type string, payload_digest string, payload_bytes long, refers_to long, payload binary")


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the warehouse, then read every record back.

    The digest of a stored payload is computed again from what was read.
    """
    folder = f"{warehouse_root(spark)}/archives/{new_run_id()}"
    found = read_archives(write_archives(read_table(spark, data_dir, "pages"), folder), folder)
    return found.select("page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
