"""Web archives as seekable Zstandard bundles.

A bundle is a WARC file whose records lie in independent Zstandard frames, a few hundred
KB of records to a frame. A seek table in its footer gives each frame's sizes, so any WARC
reader can read the whole file, and a reader with the index fetches one record by reading
one frame. The index maps a record's identifier to bundle, frame and the offset within it.

Tasks write bundles under names of their own and report them in the index. A task that is
repeated writes another bundle, and only the one in the index counts.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingpulse.llm.storage import stored

FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 256 << 20
LEAST_REVISIT = 1000
INDEX_SCHEMA = "bundle string, frame long, page_ids array<long>, offsets array<long>"
RECORD_SCHEMA = "page_id long, record_type string, refers_to long, payload_digest string, payload binary"

#: The seekable format: a skippable frame with one entry for each frame, then a footer.
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_FOOTER = struct.Struct("<IBI")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit has no payload of its own."""
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Target-URI: {' '.join((url or '').split())}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
        payload = b""
    return "\r\n".join([*lines, f"Content-Length: {len(payload)}", "", ""]).encode() + payload + b"\r\n\r\n"


def parse(data: bytes, at: int) -> dict:
    """The record that begins at an offset of a frame."""
    end = data.index(b"\r\n\r\n", at)
    head = dict(line.split(": ", 1) for line in data[at:end].decode().split("\r\n")[1:])
    number = lambda name: int(head[name].removeprefix("<urn:page:").removesuffix(">")) if name in head else None
    return {
        "page_id": number("WARC-Record-ID"),
        "record_type": head["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": data[end + 4 : end + 4 + int(head["Content-Length"])],
    }


class Bundle:
    """A bundle being written."""

    def __init__(self, folder: str):
        import zstandard

        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        self.file = store.open_output_stream(f"{path}/{self.name}", compression=None)
        self.zstd, self.sizes, self.size = zstandard.ZstdCompressor(level=3), [], 0
        self.frame, self.ids, self.offsets = bytearray(), [], []

    def add(self, page_id: int, data: bytes) -> dict | None:
        """Adds a record; gives the index row of the frame that it fills."""
        self.ids.append(page_id)
        self.offsets.append(len(self.frame))
        self.frame += data
        return self.flush() if len(self.frame) >= FRAME_BYTES else None

    def flush(self) -> dict:
        packed = self.zstd.compress(bytes(self.frame))
        self.file.write(packed)
        row = {"bundle": self.name, "frame": len(self.sizes), "page_ids": self.ids, "offsets": self.offsets}
        self.sizes.append((len(packed), len(self.frame)))
        self.size += len(packed)
        self.frame, self.ids, self.offsets = bytearray(), [], []
        return row

    def close(self) -> None:
        table = b"".join(struct.pack("<II", *x) for x in self.sizes) + _FOOTER.pack(len(self.sizes), 0, _SEEKABLE)
        self.file.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.file.close()


def frame_places(file, size: int) -> list[tuple[int, int]]:
    """Offset and packed size of each frame, from the footer of a bundle."""
    file.seek(size - _FOOTER.size)
    n, _, magic = _FOOTER.unpack(file.read(_FOOTER.size))
    if magic != _SEEKABLE:
        raise ValueError("not a seekable Zstandard file")
    file.seek(size - _FOOTER.size - 8 * n)
    sizes = [packed for packed, _ in struct.iter_unpack("<II", file.read(8 * n))]
    places, at = [], 0
    for packed in sizes:
        places.append((at, packed))
        at += packed
    return places


def write_archive(pages: DataFrame, folder: str, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Writes a record for every row of ``pages`` (page_id, url, html) and returns the index of frames.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at least
    ``least_revisit`` bytes, the one with the largest page_id is the response that the others
    refer to. ``folder`` is a URI that all executors can write to. Page ids are whole numbers,
    each once; rows without one are refused.
    """
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    # Payloads never meet by digest: only ids do, and each page then looks up its own.
    digests = stored(rows.where(F.octet_length("payload") >= least_revisit).select("page_id", "digest"), "page-digests")
    original = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(original, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    rows = rows.join(revisits, "page_id", "left").select("page_id", "url", "payload", "digest", "refers_to")

    def bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        shape = pa.schema([("bundle", pa.string()), ("frame", pa.int64()), ("page_ids", pa.list_(pa.int64())), ("offsets", pa.list_(pa.int64()))])
        for batch in batches:
            for i in range(len(batch)):
                page_id, url, payload, digest, refers_to = (c[i].as_py() for c in batch.columns)
                if page_id is None:
                    raise ValueError("a page has no page_id")
                bundle = bundle or Bundle(folder)
                if row := bundle.add(page_id, record(page_id, url, payload, digest, refers_to)):
                    yield pa.RecordBatch.from_pylist([row], shape)
                if bundle.size >= BUNDLE_BYTES and not bundle.ids:
                    bundle.close()
                    bundle = None
        if bundle:
            if bundle.ids:
                yield pa.RecordBatch.from_pylist([bundle.flush()], shape)
            bundle.close()

    return stored(rows.mapInArrow(bundles, INDEX_SCHEMA), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that an index lists, each read from its own frame: page_id, record_type, refers_to,
    payload_digest, payload (empty for revisits)."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        store, path = fs.FileSystem.from_uri(folder)
        zstd, name, file, places = zstandard.ZstdDecompressor(), None, None, []
        shape = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name = row["bundle"]
                    file = store.open_input_file(f"{path}/{name}")
                    places = frame_places(file, file.size())
                at, packed = places[row["frame"]]
                file.seek(at)
                frame = zstd.decompress(file.read(packed))
                yield pa.RecordBatch.from_pylist([parse(frame, o) for o in row["offsets"]], shape)

    return index.mapInArrow(records, RECORD_SCHEMA)
