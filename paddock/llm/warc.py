"""Web archives: pages written as WARC records and read back in parallel.

Archives are plain WARC 1.1 files. A page whose payload is stored elsewhere in
the same write becomes a revisit record that names it.

Reading splits files anywhere. Tasks cut their part at every occurrence of the
record's first line, which payloads can hold too, and note for each piece
where the record after it would begin. From the start of a file these notes
form a chain; following it by pointer jumping leaves exactly the true records.
The index of one file is followed in one task; payloads are not in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.stored import Steps

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
#: Payloads with fewer bytes are always stored.
MIN_REVISIT_BYTES = 1000
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _lines(*fields: tuple[str, Column]) -> Column:
    """Header lines; a field that is null is left out."""
    return F.concat_ws("", *(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields))


def _page_uri(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def write_archives(pages: DataFrame, path: str, steps: Steps) -> None:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``) into a new folder.

    Of equal payloads with at least ``MIN_REVISIT_BYTES`` bytes, the page with
    the largest id is stored and the others revisit it. A null payload is
    empty; a null url or id has no header line.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).alias("n"))
    copies = rows.where(F.col("n") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
    copies = steps.keep(copies.where("copies > 1").drop("copies"), "copies")
    joined = rows.join(copies, "digest", "left")
    revisit = F.coalesce(F.col("stored_id") != F.col("page_id"), F.lit(False))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _lines(("Content-Length", F.col("n"))), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = _lines(
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _page_uri(F.col("page_id"))),
        ("WARC-Date", F.lit(now)),
        ("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", " ")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        ("WARC-Refers-To", F.when(revisit, _page_uri(F.col("stored_id")))),
        ("WARC-Profile", F.when(revisit, _REVISIT)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length("block")),
    )
    record = F.concat(F.lit(MAGIC), head, F.lit("\r\n"), "block")
    joined.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives' bytes between magic lines, with the part of the file they were read from."""
    return spark.read.option("lineSep", MAGIC).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"), F.col("value").cast("binary").alias("piece")
    )


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch with the places of its pieces in their part, in bytes, magic lines included."""
    place, at = None, 0
    for batch in batches:
        found = []
        for file, part, size in zip(batch.column("file").to_pylist(), batch.column("part").to_pylist(), pc.binary_length(batch.column("piece")).to_pylist()):
            if (file, part) != place:
                place, at = (file, part), 0
            found.append(at)
            at += size + len(MAGIC)
        yield batch, np.array(found, np.int64)


def _length(stated: bytes | str) -> int | None:
    """A stated number of bytes; None for anything else, which payloads that look like records can state."""
    stated = stated.strip()
    return int(stated) if stated.isdigit() and stated.isascii() and len(stated) <= 15 else None


def _parse(piece: bytes) -> tuple[dict[str, str], int] | None:
    """Header fields by lower-case name and where the record's block begins; None if this is no header."""
    end = piece.find(b"\r\n\r\n")
    fields = {}
    for line in piece[: max(end, 0)].split(b"\r\n"):
        name, colon, value = line.partition(b":")
        if not colon:
            return None
        fields[name.strip().lower().decode("utf-8", "replace")] = value.strip().decode("utf-8", "replace")
    return None if _length(fields.get("content-length", "")) is None else (fields, end + 4)


def _payload(block: bytes) -> tuple[bytes, int]:
    """The payload of an HTTP block and the length that its header states."""
    head, _, payload = block.partition(b"\r\n\r\n")
    stated = [_length(line.partition(b":")[2]) for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    return payload, stated[0] if stated and stated[0] is not None else len(payload)


_FOUND = "file string, part long, at long, size long, next long, record_type string, record_id string, refers_to string, payload_bytes long, payload_digest string"


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each piece would be if a record began before it.

    ``next`` is how far after the piece's own place the following record would
    begin; 0 if the piece is no record. A block that the piece does not hold
    to its end has no digest yet.
    """
    names = [f.split()[0] for f in _FOUND.split(", ")]
    rows = []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.string() if " string" in f else pa.int64() for f in _FOUND.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    pieces = ((*(batch.column(k)[i].as_py() for k in range(2)), at, batch.column(2)[i].as_py()) for batch, places in _places(batches) for i, at in enumerate(places))
    for file, part, at, piece in pieces:
        size = len(piece) + len(MAGIC)
        if (parsed := _parse(piece)) is None:
            rows.append((file, part, at, size, 0, None, None, None, None, None))
        else:
            fields, begin = parsed
            end = begin + int(fields["content-length"])
            payload, stated = _payload(piece[begin:end])
            kind, digest = fields.get("warc-type"), None
            if kind == "revisit":
                digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
            elif end <= len(piece):
                stated, digest = len(payload), hashlib.sha1(payload).hexdigest()
            rows.append((file, part, at, size, end + len(END) + len(MAGIC), kind, fields.get("warc-record-id"), fields.get("warc-refers-to"), stated, digest))
        if len(rows) >= 10_000:
            yield batch_of(rows)
            rows = []
    if rows:
        yield batch_of(rows)


def _follow(found: pd.DataFrame) -> pd.DataFrame:
    """Mark the true records of one file and give every piece the record that it belongs to."""
    found = found.sort_values(["part", "at"], ignore_index=True)
    # The piece before the first magic line is empty, so a record's piece begins where its magic line ends.
    offset = np.concatenate(([0], np.cumsum(found["size"].to_numpy())[:-1]))
    target = offset + found["next"].to_numpy()
    following = np.minimum(np.searchsorted(offset, target), len(offset) - 1)
    stop = len(offset)
    jump = np.append(np.where((found["next"] > 0) & (offset[following] == target), following, stop), stop)
    true = np.zeros(stop + 1, bool)
    true[1:2] = found["size"][0] == len(MAGIC)
    while not true[jump[true]].all():
        true[jump[true]] = True
        jump = jump[jump]
    true = true[:stop] & (found["next"] > 0)
    owner = np.maximum.accumulate(np.where(true, np.arange(stop), 0))
    return found.assign(is_record=true, record=offset[owner], offset=offset)


def read_archives(spark: SparkSession, path: str, steps: Steps) -> DataFrame:
    """One row per record: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    The digest of a response is computed from the bytes read.
    """
    found = _pieces(spark, path).mapInArrow(_candidates, _FOUND)
    index = found.groupBy("file").applyInPandas(_follow, _FOUND + ", is_record boolean, record long, offset long")
    index = steps.keep(index, "index")
    records = index.where("is_record")
    cut = records.where("payload_digest is null").select("file", "record")
    wanted = steps.keep(index.join(cut, ["file", "record"]).select("file", "record", "part", "at"), "cut-records")
    whole = _joined_payloads(_pieces(spark, path), wanted)
    full = records.join(whole, ["file", "record"], "left")
    return full.select(
        F.expr("try_cast(regexp_extract(record_id, '^<urn:page:(-?[0-9]+)>$', 1) as long)").alias("page_id"),
        F.coalesce("whole_bytes", "payload_bytes").alias("payload_bytes"),
        F.coalesce("whole_digest", "payload_digest").alias("payload_digest"),
        "record_type",
        F.expr("try_cast(regexp_extract(refers_to, '^<urn:page:(-?[0-9]+)>$', 1) as long)").alias("refers_to"),
    )


def _joined_payloads(pieces: DataFrame, wanted: DataFrame) -> DataFrame:
    """Length and digest of payloads that hold the magic line, put together from their pieces."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, places in _places(batches):
            yield batch.append_column("at", pa.array(places))

    def digest(parts: pd.DataFrame) -> pd.DataFrame:
        block = MAGIC.encode().join(parts.sort_values(["part", "at"])["piece"])
        fields, begin = _parse(block)
        payload, _ = _payload(block[begin : begin + int(fields["content-length"])])
        return pd.DataFrame({"file": parts["file"][:1], "record": parts["record"][:1], "whole_bytes": len(payload), "whole_digest": hashlib.sha1(payload).hexdigest()})

    joined = pieces.mapInArrow(place, "file string, part long, piece binary, at long").join(wanted, ["file", "part", "at"])
    return joined.groupBy("file", "record").applyInPandas(digest, "file string, record long, whole_bytes long, whole_digest string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives, read them back and return what was read.

    One row per page: ``page_id``, ``payload_bytes`` and ``payload_digest``
    (SHA-1 in hex) of the full payload, ``record_type`` (``response`` or
    ``revisit``) and ``refers_to`` (the page with the payload, for revisits).
    Null and empty payloads are responses of 0 bytes. Rows that repeat a page
    each have a record. Other columns are ignored.
    """
    steps = Steps(pages.sparkSession, "archives")
    path = steps.path("warc")
    write_archives(pages, path, steps)
    return read_archives(pages.sparkSession, path, steps)
