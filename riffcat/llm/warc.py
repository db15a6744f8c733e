"""WARC archives compressed with Zstandard: one frame per record, after a skippable frame that holds the dictionary."""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riffcat.llm.stored import join_groups, store

#: Magic number of the skippable frame that holds a dictionary; any of the sixteen skippable numbers is skipped elsewhere.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, SAMPLE_BYTES = 32_768, 2_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REQUIRED = ("warc-type", "warc-record-id", "warc-date", "content-length")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. A revisit keeps the HTTP head, which states the payload's length, and leaves out the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to else head + payload
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Content-Type": "application/http; msgtype=response"}
    if uri:
        fields["WARC-Target-URI"] = quote(uri, safe=":/?#[]@!$&'()*+,;=%~")
    if refers_to:
        fields |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def make_dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary trained on the samples, or their beginning where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[:DICTIONARY_BYTES])


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """The parts of an archive: the dictionary made from the first records, then a frame for each record."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if not held:
        return
    dictionary = make_dictionary(held)
    data = dictionary.as_bytes()
    yield struct.pack("<II", DICTIONARY_FRAME, len(data)) + data
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, held)
    held.clear()
    yield from map(compressor.compress, records)


def split_frames(archive: bytes) -> Iterator[tuple[bytes, str | None]]:
    """``(record, problem)`` for each frame. A damaged or cut-off frame ends the archive with a problem."""
    view, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at >= 8 and (magic := struct.unpack_from("<II", view, at))[0] & 0xFFFFFFF0 == 0x184D2A50:
            if at == 0 and magic[0] == DICTIONARY_FRAME:
                data = bytes(view[8:8 + magic[1]])
                if data[:4] == b"\x28\xb5\x2f\xfd":  # dictionaries may themselves be compressed
                    data = zstandard.ZstdDecompressor().decompressobj().decompress(data)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data))
            at += 8 + magic[1]
            continue
        frame, parts = decompressor.decompressobj(), []
        try:
            while not frame.eof:
                piece = view[at:at + 65_536]
                if not piece:
                    yield b"".join(parts), "the last frame is cut off"
                    return
                parts.append(frame.decompress(piece))
                at += len(piece) - len(frame.unused_data)
        except zstandard.ZstdError as error:
            yield b"".join(parts), f"damaged frame: {error}"
            return
        yield b"".join(parts), None


def parse_record(record: bytes) -> dict:
    """Fields of one record; ``problem`` says what is wrong with its headers, lengths or digest, else null."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    out = {"record_id": fields.get("warc-record-id", "").strip("<>") or None, "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
           "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
           "payload": None, "payload_bytes": None, "problem": None}
    length = fields.get("content-length", "")
    if not gap or not version.startswith("WARC/1."):
        return out | {"problem": "no WARC header"}
    if missing := [f for f in REQUIRED if not fields.get(f)]:
        return out | {"problem": f"missing {', '.join(missing)}"}
    if not length.isdecimal() or int(length) + 4 != len(rest) or not rest.endswith(b"\r\n\r\n"):
        return out | {"problem": f"Content-Length is {length}, the block has {len(rest) - 4} bytes"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = next((v.strip() for k, _, v in (h.partition(b":") for h in http.split(b"\r\n")) if k.strip().lower() == b"content-length"), b"")
    out["payload_bytes"] = int(stated) if stated.isdigit() else len(payload)
    if out["record_type"] != "revisit":
        out["payload"] = payload
        if out["payload_bytes"] != len(payload):
            out["problem"] = f"the payload has {len(payload)} bytes instead of {out['payload_bytes']}"
        elif out["payload_digest"] not in (None, payload_digest(payload)):
            out["problem"] = "the payload doesn't have the stated digest"
    return out


def mark_revisits(pages: DataFrame, smallest: int = 0) -> DataFrame:
    """``id, digest, refers_to`` of the pages (``id, payload``) whose payload a page with a larger id has too, each once.

    Payloads under ``smallest`` bytes are always stored in full.
    """
    digests = store(pages.filter(F.octet_length("payload") >= smallest).select("id", F.sha1(F.col("payload").cast("binary")).alias("digest")), "payload-digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1 and refers_to is not null")
    return join_groups(digests, groups, "digest", "n", digests.count()).filter(~F.col("id").eqNullSafe(F.col("refers_to"))).select("id", "digest", "refers_to").distinct()


def _qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the scheme of its store, which is Spark's default one if it names none, as pyarrow knows it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store_ = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store_.makeQualified(path).toString().replace("s3a://", "s3://", 1)


def write_archives(pages: DataFrame, folder: str, date: str, id_col: str, uri_col: str, payload_col: str,
                   archive_bytes: int = 32_000_000, smallest: int = 0) -> DataFrame:
    """Write one record per page to ``*.warc.zst`` files in ``folder``, and return ``archive, records`` of what was written.

    Of equal payloads the page with the largest id is stored, the others refer to it; rows that repeat that page are stored too. An id may have several payloads, which are
    told apart, and pages without an id refer to others but are never referred to. Null payloads count as empty. Record ids are ``urn:page:`` and the page's id, if it has one.
    An empty table gives an empty folder.
    An archive holds about ``archive_bytes`` of payload, so that a reader can hold it in memory. Each task writes its own file under a temporary name
    and renames it at the end: a repeated task replaces the file, and a stopped one leaves none. ``folder`` may be in any store
    that both Spark and pyarrow open.
    """
    total = pages.agg(F.coalesce(F.sum(F.octet_length(payload_col)), F.lit(0))).first()[0]
    parts = max(1, -(-total // archive_bytes))
    records = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    page = F.coalesce(F.col("id").cast("string"), F.lit("")).alias("page")
    marks = mark_revisits(records.select("id", "payload"), smallest).select(page, "digest", F.col("refers_to").cast("string").alias("refers_to"))
    records = records.select(page, "uri", "payload", F.sha1(F.col("payload").cast("binary")).alias("digest"))
    # Marks travel with the pages and come before the rows they belong to, so payloads are shuffled once.
    dealt = records.unionByName(marks, allowMissingColumns=True).repartition(parts, "page", "digest")
    same = Window.partitionBy("page", "digest").orderBy(F.col("payload").isNotNull()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    records = dealt.withColumn("refers_to", F.first("refers_to").over(same)).filter("payload is not null").select(F.col("page").alias("id"), "uri", "payload", "refers_to")
    folder = _qualified(pages.sparkSession, folder)
    target, path = fs.FileSystem.from_uri(folder)
    target.create_dir(path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = 0

        def made() -> Iterator[bytes]:
            nonlocal count
            for batch in batches:
                for k in range(batch.num_rows):
                    count += 1
                    refers = batch["refers_to"][k].as_py()
                    yield make_record(f"urn:page:{batch['id'][k]}", batch["uri"][k].as_py(), batch["payload"][k].as_py().encode(),
                                      f"urn:page:{refers}" if refers else None, date)
        store_, path = fs.FileSystem.from_uri(folder)
        name, sink = f"part-{TaskContext.get().partitionId():06d}.warc.zst", None
        partial = f"{path}/_{name}.{uuid.uuid4().hex}"
        for part in compress_records(made()):
            if sink is None:
                sink = store_.open_output_stream(partial, compression=None)
            sink.write(part)
        if sink is not None:
            sink.close()
            store_.move(partial, f"{path}/{name}")
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})
    return store(records.mapInArrow(write, "archive string, records long"), "archives")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of all ``*.warc.zst`` files in ``folder``.

    Returns ``archive, record_id, record_type, uri, refers_to, payload_bytes, payload_digest, payload, problem``. ``payload`` is null for revisits
    and where it isn't asked for. ``problem`` is null for sound records; what follows a damaged frame can't be read.
    """
    columns = ["record_id", "record_type", "uri", "refers_to", "payload_bytes", "payload_digest", "payload", "problem"]
    schema = pa.schema([("archive", pa.string()), *[(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string()) for c in columns]])

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                rows, size, name = [], 0, batch["path"][k].as_py().rpartition("/")[2]
                for record, problem in split_frames(batch["content"][k].as_py()):
                    row = parse_record(record) | {"archive": name}
                    row["problem"] = problem or row["problem"]
                    if not with_payload:
                        row["payload"] = None
                    rows.append(row)
                    size += len(row["payload"] or b"") + 200
                    if size > 8_000_000:
                        yield batch_of(rows)
                        rows, size = [], 0
                if rows:
                    yield batch_of(rows)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path", "content")
    return files.mapInArrow(read, "archive string, record_id string, record_type string, uri string, refers_to string, payload_bytes long, "
                                  "payload_digest string, payload binary, problem string")
