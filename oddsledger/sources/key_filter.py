"""A membership filter for the files of a table: which of them can hold a given key?

The filter is a small Parquet table of a few bytes for each key. The high bits of a key's 64-bit
hash name a bucket, and a row lists the low 32 bits of the hashes that one file has in one bucket.
No stored key is ever missed, and one new key in four million points to a file in vain. Spark builds
and probes the filter, so neither keys nor filters pass through a single machine.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, explode, shiftleft, shiftright

from oddsledger.operators.relational import union_all
from oddsledger.session import empty_table, rows_per_task
from oddsledger.sources import storage

_KEYS_PER_BUCKET = 1024
_SMALL_KEY_COUNT = 1000
_ROWS_PER_PAGE = 128


def _bucket(shift: int) -> Column:
    return shiftright("hash", shift)


def _fingerprint() -> Column:
    return shiftright(shiftleft("hash", 32), 32).cast("int")


@dataclass(frozen=True)
class KeyFilter:
    """The filter in ``folder``, over so many keys."""

    folder: str
    key_count: int

    def exists(self) -> bool:
        return storage.exists(self.folder)

    def write(self, keys: DataFrame) -> None:
        """Store each key's ``hash`` and ``file``. They pack best if files hold ranges of hashes."""
        prints = collect_list(_fingerprint()).alias("prints")
        buckets = keys.groupBy(_bucket(self.shift()).alias("bucket"), "file").agg(
            prints
        )
        writer = buckets.sortWithinPartitions("bucket").write
        writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE).parquet(
            self.folder
        )

    def prints(self, spark: SparkSession, listed: Sequence[int] = ()) -> DataFrame:
        """Each key's ``bucket``, ``file`` and ``print``. ``listed`` hashes limit the pages read."""
        reader = spark.read.schema("bucket bigint, file string, prints array<int>")
        buckets = reader.parquet(storage.literal_path(self.folder))
        if listed:
            buckets = buckets.filter(
                col("bucket").isin({key >> self.shift() for key in listed})
            )
        return buckets.select("bucket", "file", explode("prints").alias("print"))

    def shift(self) -> int:
        """How many low bits of a hash have no say in its bucket."""
        return 64 - max((self.key_count // _KEYS_PER_BUCKET).bit_length(), 1)


def lookup_hashes(
    hashes: DataFrame, filters: Sequence[KeyFilter], unique: bool = False
) -> DataFrame:
    """Each ``hash`` that one of the filters knows, with every ``file`` that can hold its key.

    ``unique`` says that no hash is given twice. Filters with the same buckets share one join.
    """
    spark = hashes.sparkSession
    if not filters:
        return empty_table(spark, {"hash": "bigint", "file": "string"})
    wanted, listed, limit = (
        hashes if unique else hashes.distinct(),
        [],
        rows_per_task(spark),
    )
    count = hashes.count()
    if count <= _SMALL_KEY_COUNT and max(own.key_count for own in filters) > limit:
        listed = [row.hash for row in hashes.collect()]
    # Spark would judge a filter by its packed size, and broadcast one that is large when unpacked.
    wanted = wanted.hint("broadcast" if count <= limit else "shuffle_hash")

    def matches(shift: int) -> DataFrame:
        keys = union_all(
            own.prints(spark, listed) for own in filters if own.shift() == shift
        )
        is_match = (col("bucket") == _bucket(shift)) & (col("print") == _fingerprint())
        return wanted.join(keys, is_match).select("hash", "file")

    return union_all(map(matches, {own.shift() for own in filters}))


def find_candidate_files(hashes: DataFrame, filters: Sequence[KeyFilter]) -> list[str]:
    """The files of any of the filters that can hold one of the keys with these ``hash`` values."""
    return [
        row.file
        for row in lookup_hashes(hashes, filters).select("file").distinct().collect()
    ]
