"""WARC archives with an index: written once, read by coalesced byte ranges."""

from __future__ import annotations

import datetime as dt
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pnlcast.llm.scratch import Scratch

#: Payloads of fewer bytes are always stored in full.
REVISIT_BYTES = 100
#: An archive is closed beyond this size; two records are read at once if less than GAP lies between them.
ARCHIVE_BYTES, GAP, RANGE_BYTES = 256 << 20, 64 << 10, 8 << 20

#: Headers for the id of a record's page and, in a revisit, of the page that holds the payload.
PAGE_ID, ORIGINAL = "X-Page-ID", "X-Original-Page-ID"

INDEX = "page_id long, url string, payload_digest string, record_type string, archive string, offset long, length long"
PAGE = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, written: str, refers_to: int | None) -> bytes:
    """One WARC/1.1 record, compressed on its own.

    Page ids may repeat or be missing, so the record has an id of its own and page ids stand in
    headers of their own. A page without a URL takes the record's id for one.
    """
    own_id = uuid.uuid4().urn
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{own_id}>",
        "WARC-Date": written,
        "WARC-Target-URI": own_id if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID: page_id,
        ORIGINAL: refers_to,
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    text = io.BytesIO(zlib.decompress(data, 31))

    def headers() -> dict[str, str]:
        text.readline()
        found = {}
        while line := text.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            found[name] = value
        return found

    warc = headers()
    start = text.tell()
    http = headers()
    return warc, http, text.read(int(warc["Content-Length"]) - (text.tell() - start))


def _write(batches: Iterator[pd.DataFrame], folder: str, written: str) -> Iterator[pd.DataFrame]:
    """Write a partition's records to archives of its own and return their index.

    The names carry the attempt's number, so an attempt that was lost leaves
    files that no index mentions.
    """
    store, path = fs.FileSystem.from_uri(folder)
    task, number, archive, offset, name = TaskContext.get(), 0, None, 0, ""
    try:
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in batch[["page_id", "url", "html", "refers_to"]].astype(object).itertuples(index=False):
                page_id, refers_to = (None if pd.isna(x) else int(x) for x in (page_id, refers_to))
                payload = (html or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                if archive is None or offset > ARCHIVE_BYTES:
                    if archive is not None:
                        archive.close()
                    name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{number:04d}.warc.gz"
                    archive, offset, number = store.open_output_stream(f"{path}/{name}", compression=None), 0, number + 1
                record = _record(page_id, url, payload, digest, written, refers_to)
                archive.write(record)
                rows.append((page_id, url, digest, "response" if refers_to is None else "revisit", name, offset, len(record)))
                offset += len(record)
            yield pd.DataFrame(rows, columns=["page_id", "url", "payload_digest", "record_type", "archive", "offset", "length"]).astype({"page_id": "Int64"})
    finally:
        if archive is not None:
            archive.close()


def write_archives(pages: DataFrame, scratch: Scratch) -> DataFrame:
    """Write one record per page and return the stored index.

    Of equal payloads of at least REVISIT_BYTES bytes, the page with the smallest
    page_id is a response and the others are revisits that name it. NULL html is
    an empty payload, a NULL url stays NULL, and a page with a NULL
    page_id is always a response. Rows that repeat a page_id are stored one by
    one, each as its own payload asks; the digest of a revisit tells which of
    them it means. An empty table gives an empty index.
    """
    html = F.coalesce("html", F.lit(""))
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha2(html, 256).alias("digest"))
    payloads = own.where("page_id is not null").select("page_id", "digest", F.octet_length(html).alias("size"))
    payloads = scratch.store(payloads.where(f"size >= {REVISIT_BYTES}").select("page_id", "digest"), "payloads")
    firsts = payloads.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).where("refers_to < last")
    revisits = payloads.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    scratch.make("archives")
    written = f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    # pages spread evenly by their ids and payloads, also where one of the two repeats
    records = own.join(revisits.hint("merge"), ["page_id", "digest"], "left")
    return scratch.store(records.mapInPandas(partial(_write, folder=scratch.path("archives"), written=written), INDEX), "index")


def _read(batches: Iterator[pd.DataFrame], folder: str, with_payload: bool) -> Iterator[pd.DataFrame]:
    """Read records that arrive sorted by archive and offset, several at once where they lie close together."""
    store, path = fs.FileSystem.from_uri(folder)

    def ranges(batch: pd.DataFrame) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
        held: list[tuple[int, int]] = []
        name = ""
        for archive, offset, length in batch[["archive", "offset", "length"]].itertuples(index=False):
            if held and (archive != name or offset > sum(held[-1]) + GAP or offset + length - held[0][0] > RANGE_BYTES):
                yield name, held[0][0], sum(held[-1]) - held[0][0], held
                held = []
            name = archive
            held.append((offset, length))
        if held:
            yield name, held[0][0], sum(held[-1]) - held[0][0], held

    def page(number: str | None) -> int | None:
        return None if number is None else int(number)

    for batch in batches:
        for name, start, size, records in ranges(batch):
            with store.open_input_file(f"{path}/{name}") as file:
                data = file.read_at(size, start)
            rows = []
            for offset, length in records:
                warc, http, payload = parse_record(data[offset - start : offset - start + length])
                digest = warc["WARC-Payload-Digest"].removeprefix("sha256:")
                if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"damaged record at {offset} in {name}: the digest does not match")
                kind = warc["WARC-Type"]
                url = warc["WARC-Target-URI"]
                url = None if warc["WARC-Record-ID"] == f"<{url}>" else url
                rows.append((page(warc.get(PAGE_ID)), url, int(http["Content-Length"]), digest, kind, page(warc.get(ORIGINAL)), payload if with_payload and kind == "response" else None))
            columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
            yield pd.DataFrame(rows, columns=columns).astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Records that ``index`` lists (any selection of its rows), read by byte ranges.

    The rows are dealt by stretches of archives and sorted by place, so that
    neighbouring records are read together. Payloads are checked against their
    digests; a revisit has the size and digest of the payload it refers to, and
    no payload of its own.
    """
    stretch = F.floor(F.col("offset") / (4 * RANGE_BYTES))
    placed = index.select("archive", "offset", "length").repartition("archive", stretch).sortWithinPartitions("archive", "offset")
    return placed.mapInPandas(partial(_read, folder=folder, with_payload=with_payload), PAGE)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write all pages to archives, read them back and describe each record.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to and url.
    """
    scratch = Scratch(pages.sparkSession, "web-archive")
    index = write_archives(pages, scratch)
    records = read_archives(index, scratch.path("archives"), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
