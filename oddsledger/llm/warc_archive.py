"""A content-addressed archive of WARC records, stored as two Parquet tables in one directory.

``payloads`` holds each distinct payload once, keyed by SHA-256. ``headers`` holds each record's
exact header bytes and payload address. Joining them reconstructs the records byte for byte.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    octet_length,
    raise_error,
    sha2,
    unhex,
    when,
    xxhash64,
)

from oddsledger.llm.frames import split_by_bloom_filter
from oddsledger.session import materialize

_HEADERS_SCHEMA = "header binary, address binary, witness long"
_PAYLOADS_SCHEMA = "address binary, payload binary"


def _content_address() -> Column:
    return unhex(sha2("payload", 256))


def _raise_payload_error(message: str) -> Column:
    return raise_error(concat(lit(f"{message}: "), F.hex("address")))


def write_archive(records: DataFrame, archive_dir: str) -> None:
    """Write rows of ``header`` and ``payload`` to a new archive directory.

    Payloads are deduplicated by address after a second, independent hash checks for collisions.
    A null or empty payload has no address and is read back as empty. Duplicate records each keep
    their header, other columns are ignored, and empty input produces an empty archive.
    """
    address = when(octet_length("payload") > 0, _content_address()).alias("address")
    addressed = records.select("header", "payload", address)
    headers = addressed.select(
        "header", "address", xxhash64("payload").alias("witness")
    )
    headers.write.parquet(f"{archive_dir}/headers", compression="zstd")

    stored_headers = records.sparkSession.read.schema(_HEADERS_SCHEMA).parquet(
        f"{archive_dir}/headers"
    )
    hashes_match = F.min("witness") == F.max("witness")
    ref_count = when(hashes_match, count("*")).otherwise(
        _raise_payload_error("different payloads share an address")
    )
    address_counts = (
        stored_headers.filter("address IS NOT NULL")
        .groupBy("address")
        .agg(ref_count.alias("uses"))
    )
    duplicate_addresses = materialize(
        address_counts.filter("uses > 1").select("address")
    )

    # Only candidate duplicates need to be shuffled for deduplication.
    payloads = addressed.filter(octet_length("payload") > 0).select(
        "address", "payload"
    )
    candidates, unique = split_by_bloom_filter(payloads, duplicate_addresses, "address")
    deduplicated = unique.union(candidates.dropDuplicates(["address"]))
    deduplicated.write.parquet(f"{archive_dir}/payloads", compression="zstd")


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read all archived records as ``header`` and ``payload``.

    Each payload is verified against its hash. Reading a missing or altered one raises an error.
    """
    headers = spark.read.schema(_HEADERS_SCHEMA).parquet(f"{archive_dir}/headers")
    payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{archive_dir}/payloads")
    valid_payload = when(_content_address() == col("address"), col("payload"))
    verified = valid_payload.otherwise(
        _raise_payload_error("a payload is missing or altered")
    ).alias("payload")
    with_payload = headers.filter("address IS NOT NULL").join(
        payloads, "address", "left"
    )
    header_only = headers.filter("address IS NULL").select(
        "header", lit(b"").alias("payload")
    )
    return with_payload.select("header", verified).union(header_only)
