"""Web archives (WARC): writing pages, normalising monolithic gzip files, reading by offset.

Spark's text writer compresses each file as one gzip stream, from which no single record can
be read.  The normaliser inflates such a file once, as a stream, writes every record as a gzip
member of its own and notes each member's place in an index file beside the archive.  With that
index a reader fetches any record on its own, and the records of one archive can be spread
over many tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.session import join_path

END = "\r\n"
#: Payloads shorter than this are stored again rather than referred to.
LEAST_SHARED_BYTES = 100
COPY_BYTES = 1 << 18
HTTP_HEAD = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
RECORD_ID = "urn:page:"
LEVEL = 4
INDEX = "archive string, offset long, length long"


def write_archives(pages: DataFrame, target: str, captured_at: str = "1970-01-01T00:00:00Z", id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write a record for each row of ``pages`` to gzip files below the folder ``target``.

    Of records with equal payloads of at least LEAST_SHARED_BYTES, the one with the smallest
    identifier is a response and the others revisit it.  NULL counts as an empty payload, and a NULL
    address is left out.  An empty table gives archives without records.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.col(url_col), r"[\x00-\x20]", "%20").alias("url"),
                        F.coalesce(html_col, F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    first = (rows.where((F.octet_length("html") >= LEAST_SHARED_BYTES) & F.col("id").isNotNull())
             .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisit = F.col("first") != F.col("id")
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, "").otherwise(F.col("html")))
    head = F.concat_ws(
        END, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit(f"WARC-Record-ID: <{RECORD_ID}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.lit(f"WARC-Date: {captured_at}"), F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), "digest"), F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")))
    (rows.join(first, "digest", "left").select(F.concat(head, F.lit(END + END), block).alias("record"))
     .write.option("compression", "gzip").option("lineSep", END + END).text(target))


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _head(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """A record's header lines and their fields; nothing at the end of the file."""
    lines = []
    while line := stream.readline():
        if line.strip():
            lines.append(line)
        elif lines:
            break
    fields = (line.decode().split(":", 1) for line in lines[1:])
    return b"".join(lines), {name.strip().lower(): value.strip() for name, value in fields}


def normalise_archive(source: BinaryIO, target: BinaryIO) -> Iterator[tuple[int, int]]:
    """Copy each record of a compressed stream to ``target`` as a member of its own; yields offset and length.

    Records pass through in pieces, so memory does not grow with their size.
    """
    offset = 0
    with gzip.open(source) as stream:
        while True:
            head, fields = _head(stream)
            if not head:
                return
            pack = zlib.compressobj(LEVEL, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
            length = target.write(pack.compress(head + END.encode()))
            left = int(fields["content-length"])
            while left:
                piece = stream.read(min(left, COPY_BYTES))
                if not piece:
                    raise EOFError("the archive ends inside a record")
                left -= len(piece)
                length += target.write(pack.compress(piece))
            length += target.write(pack.compress(2 * END.encode()) + pack.flush())
            yield offset, length
            offset += length


def _normalise(target: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, name = _open(path)
                out, folder = _open(target)
                archive = f"{folder}/{re.sub(r'[.].*$', '', name.rsplit('/', 1)[-1])}.warc.gz"
                # Only whole files get their final name, so a task that runs again replaces equal files.
                own = f"{archive}.{uuid.uuid4().hex}"
                with store.open_input_stream(name, compression=None) as source, out.open_output_stream(own, compression=None) as sink:
                    places = list(normalise_archive(source, sink))
                with out.open_output_stream(f"{own}.index", compression=None) as sink:
                    for offset, length in places:
                        sink.write((json.dumps({"archive": archive.rsplit("/", 1)[-1], "offset": offset, "length": length}) + "\n").encode())
                out.move(own, archive)
                out.move(f"{own}.index", re.sub("[.]warc[.]gz$", ".index.json", archive))
                yield pd.DataFrame({"archive": [archive], "records": [len(places)]})

    return run


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite all archives below ``source`` into ``target``; returns ``archive, records`` for each."""
    files = spark.read.format("binaryFile").load(source).select("path")
    out, folder = _open(target)
    out.create_dir(folder)
    spread = files.repartition(max(1, files.count()))
    rows = spread.mapInPandas(_normalise(target), "archive string, records long").collect()  # one row per archive
    return spark.createDataFrame(rows, "archive string, records long")


def _read(folder: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = _open(folder)
        for batch in batches:
            for archive, places in batch.groupby("archive"):
                with store.open_input_file(f"{path}/{archive}") as file:
                    rows = []
                    for offset, length in zip(places["offset"], places["length"]):
                        file.seek(offset)
                        rows.append(_record(file.read(length)))
                yield pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]).astype(
                    {"page_id": "Int64", "refers_to": "Int64"})

    return run


def _record(member: bytes) -> tuple:
    """Identifier, type, reference, payload size and payload digest of a compressed record."""
    head, _, rest = gzip.decompress(member).partition(2 * END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split(END)[1:])
    payload = rest[:int(fields["Content-Length"])].partition(2 * END.encode())[2]

    def page(name: str) -> int | None:
        number = fields.get(name, "")[len(RECORD_ID) + 1:-1]
        return int(number) if number else None

    return page("WARC-Record-ID"), fields["WARC-Type"], page("WARC-Refers-To"), len(payload), hashlib.sha256(payload).hexdigest()


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of every record in normalised archives.

    A revisit has the size and digest of the payload that it refers to.
    """
    places = spark.read.schema(INDEX).json(join_path(folder, "*.index.json"))
    records = places.mapInPandas(
        _read(folder), "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string")
    own = records.where("refers_to IS NULL")
    told = own.select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    again = records.where("refers_to IS NOT NULL").drop("payload_bytes", "payload_digest").join(told, "refers_to")
    return own.select(columns).unionByName(again.select(columns))
