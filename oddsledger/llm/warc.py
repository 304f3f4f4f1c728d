"""Build, describe, read and write WARC 1.1 records (ISO 28500).

A record is represented as two binary columns: ``payload`` is the content, and ``header`` is every
byte before it, including HTTP headers. ``oddsledger.llm.warc_archive`` stores records in this form.
"""

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    lit,
    lpad,
    make_valid_utf8,
    md5,
    nullif,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from oddsledger.functions.batches import Batches, iter_rows
from oddsledger.llm.frames import bind_once, or_empty, split_by_bloom_filter
from oddsledger.session import materialize
from oddsledger.sources import storage

_BLANK_LINE = "\r\n\r\n"
_HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's conv and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_BATCH_BYTES = 4 << 20


def record_bytes() -> Column:
    """Serialize the ``header`` and ``payload`` columns into a complete WARC record."""
    return concat("header", "payload", lit(_BLANK_LINE.encode()))


def base32_sha1(content: Column) -> Column:
    """Return the Base32 SHA-1 digest that WARC tools expect.

    Each group of ten hex digits converts to eight Base32 digits.
    """

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = [
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
        ]
        return concat(*[lpad(group, 8, "0") for group in groups])

    return translate(
        bind_once(sha1(content), hex_to_base32), _CONV_DIGITS, _BASE32_DIGITS
    )


def _record_id(page_id_col: str) -> Column:
    """Return a name-based UUID, so retries are deterministic and revisits can derive the ID."""
    hex_digest = md5(concat_ws(":", page_id_col, F.hex("digest")))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _target_uri() -> Column:
    uri = coalesce(nullif(or_empty("url"), lit("")), lit("about:blank"))
    for character in "\r\n\t ":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def build_page_records(
    pages: DataFrame, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Build one record per row of ``page_id``, ``url`` and ``html``, with capture time ``date``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    ID becomes a response record, and the others become revisit records with no payload.

    Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and whitespace in a
    URL is percent-encoded. Null IDs sort lowest, and rows tied on the largest ID are all responses.
    Pages are never split across records. Other columns are ignored, and empty input yields no rows.
    """
    content = or_empty("html").cast("binary")
    digest = unhex(sha2(content, 256)).alias("digest")
    hashed = pages.select(
        "page_id", _target_uri().alias("uri"), content.alias("content"), digest
    )
    size = octet_length("content")
    by_digest = hashed.filter(size >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    duplicates = materialize(originals.filter("copies > 1"))
    # Join only the candidate duplicates so that the remaining pages avoid a shuffle.
    candidates, unique = split_by_bloom_filter(hashed, duplicates, "digest")
    joined = candidates.join(duplicates, "digest", "left").unionByName(
        unique, allowMissingColumns=True
    )

    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    http = concat(lit(_HTTP_HEADER), size.cast("string"), lit(_BLANK_LINE))
    payload = when(is_revisit, lit(b"")).otherwise(col("content"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": col("uri"),
        "WARC-Page-ID": col("page_id"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(col("content"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http) + octet_length(payload),
    }
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    header = concat(concat_ws("\r\n", lit("WARC/1.1"), *lines), lit(_BLANK_LINE), http)
    return joined.select(
        header.cast("binary").alias("header"), payload.alias("payload")
    )


def header_field(name: str) -> Column:
    """Extract a WARC field from ``header``, returning null if it is absent."""
    fields = substring_index(
        make_valid_utf8(col("header").cast("string")), _BLANK_LINE, 1
    )
    value = regexp_extract(fields, rf"(?i)\r\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1)
    return nullif(value, lit(""))


def describe_records(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``url`` for each record.

    Size and digest are computed from the payload itself. For a revisit they come from the
    referenced record's payload, and are null if that record is missing.
    """
    payload_stats = struct(
        octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(col("payload")).alias("payload_digest"),
    )
    fields = {
        "page_id": header_field("WARC-Page-ID").try_cast("long"),
        "record_type": header_field("WARC-Type"),
        "url": header_field("WARC-Target-URI"),
        "record_id": header_field("WARC-Record-ID"),
        "target_id": header_field("WARC-Refers-To"),
        "own": payload_stats,
    }
    index = materialize(
        records.select(*[value.alias(name) for name, value in fields.items()])
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits = index.filter(~is_revisit)
    targets = non_revisits.groupBy(col("record_id").alias("target_id")).agg(
        F.max("page_id").alias("refers_to"), F.max("own").alias("own")
    )
    # Materialize so Spark can split skewed keys (heavily revisited records). Its skew join
    # optimization only applies when both sides are plain tables.
    resolved = (
        index.filter(is_revisit)
        .drop("own")
        .join(materialize(targets), "target_id", "left")
    )
    described = non_revisits.unionByName(resolved, allowMissingColumns=True)
    return described.select("page_id", "own.*", "record_type", "refers_to", "url")


def write_warc_files(
    records: DataFrame, output_dir: str, compression: str = "gzip"
) -> None:
    """Write one WARC file per partition to a new directory, using Spark's commit protocol."""
    unterminated = concat("header", "payload").cast("string")
    records.select(unterminated).write.text(
        output_dir, compression, lineSep=_BLANK_LINE
    )


def _split_records(stream: io.BufferedIOBase) -> Iterator[dict[str, bytes]]:
    blank_line = _BLANK_LINE.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError("a WARC record must start with its version")
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\r\nContent-Length:[ \t]*(\d+)", header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if length_match is None or stream.read(len(blank_line)) != blank_line:
            raise ValueError("a WARC record is cut off or misstates its length")
        is_http = re.search(rb"(?i)\r\nContent-Type:[ \t]*application/http", header)
        http, separator, payload = (
            block.partition(blank_line) if is_http else (b"", b"", block)
        )
        yield {"header": header + http + separator, "payload": payload}


def _read_files(files: Batches) -> Iterator[pa.RecordBatch]:
    for file in iter_rows(files):
        with io.BufferedReader(storage.open_file(file["path"])) as raw:
            stream = gzip.GzipFile(fileobj=raw) if file["path"].endswith(".gz") else raw
            batch, batch_bytes = [], 0
            for record in _split_records(stream):
                batch.append(record)
                batch_bytes += len(record["header"]) + len(record["payload"])
                if batch_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(batch)
                    batch, batch_bytes = [], 0
            if batch:
                yield pa.RecordBatch.from_pylist(batch)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files incrementally. A malformed file raises an error."""
    files = spark.read.format("binaryFile").load(path).select("path")
    return files.mapInArrow(_read_files, "header binary, payload binary")
