"""A merge-on-read Parquet table whose upsert cost scales with the batch size."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    lit,
    struct,
    substring_index,
    xxhash64,
)

from oddsledger.operators.relational import first_per_key, rebalance, union_all
from oddsledger.schemas import Columns, to_ddl
from oddsledger.session import cached, empty_table, rows_per_task
from oddsledger.sources import storage
from oddsledger.sources.key_filter import KeyFilter, find_candidate_files, lookup_hashes

NO_BATCH = -1

Transform = Callable[[DataFrame], DataFrame]

# Compact a run once the later runs hold this many times its row count.
_GROWTH_FACTOR = 3
# Maximum number of key hashes to broadcast, which avoids shuffling the stored rows.
_FEW_HASHES = 2_000_000
# Approximate broadcast size of a full key, measured in hashes.
_HASHES_PER_KEY = 8
# A broadcast hash is larger than a shuffled key, so each must prune several rows to pay off.
_ROWS_PER_HASH = 4


class MergedTable:
    """A table with one row per value of ``keys``, partitioned by ``period`` if it has that column.

    ``merge`` must reduce rows to one per key, with the same result however they are batched. Each
    batch is written as a new *run* of files and made visible by a small commit file, so an
    interrupted write leaves the previous state intact. Keys duplicated in later runs are merged on
    read, and runs are compacted whenever they have grown fourfold.

    With ``filtered``, each run stores a per-file key filter, so a lookup opens only the files that
    hold a requested key. A run written by ``keep_best`` records the keys it replaces. Readers skip
    those keys in earlier runs or, if there are many, merge only those keys. Rows are clustered by
    the column named by ``alike`` to improve compression. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Columns,
        keys: Sequence[str | Column],
        merge: Transform,
        filtered: bool = False,
        alike: str | None = None,
    ):
        self.spark = spark
        self.folder = storage.qualify_path(spark, folder)
        self.columns = columns
        self.merge = merge
        self._keys = [col(key) if isinstance(key, str) else key for key in keys]
        self._key = struct(*keys)
        self._hash = xxhash64(*keys)
        self._filtered = filtered
        self._alike = alike
        self._partitions = ["period"] if "period" in columns else []
        commits = [
            name
            for name in storage.list_file_names(self._log)
            if name.endswith(".json")
        ]
        self._version = int(commits[-1].removesuffix(".json")) if commits else 0

    def version(self) -> int:
        """Return the current version, which is the number of commits so far."""
        while storage.exists(self._commit_file(self._version + 1)):
            self._version += 1
        return self._version

    def exists(self) -> bool:
        return self.version() > 0

    def has_applied(self, batch_id: int) -> bool:
        """Return whether a streaming micro-batch is already committed, and is thus a replay."""
        return NO_BATCH < batch_id <= self._state()["batch_id"]

    def files(self) -> list[str]:
        """Return the paths of the current data files, relative to the table root."""
        paths = [
            (run, path) for run in self._runs() for path in self._scan(run).inputFiles()
        ]
        return sorted(run + path.rpartition(run)[2] for run, path in paths)

    def superseded(self) -> list[str]:
        """Return the unreferenced run folders, which can be deleted while no merge is running."""
        unused = set(storage.list_folder_names(self.folder)) - set(self._runs())
        return sorted(
            f"{self.folder}/{name}" for name in unused if name.startswith("run-")
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or an earlier ``version`` whose run folders still exist."""
        runs = list(self._runs(version))
        if self._has_few_replacements(runs):
            return self._unreplaced(runs)
        unique_df, merged_df = self._split(runs)
        return unique_df.union(merged_df)

    def read_by_month(self, version: int | None = None) -> DataFrame:
        """Like ``read``, but with rows grouped by month. Most rows avoid a shuffle."""
        runs = list(self._runs(version))
        if self._has_few_replacements(runs):
            return self._unreplaced(runs)
        unique_df, merged_df = self._split(runs)
        if self._has_few_repeats(runs):
            return unique_df.union(merged_df.hint("rebalance", *self._partitions))
        return unique_df.union(merged_df).hint("rebalance", *self._partitions)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, scanning only candidate files."""
        files = find_candidate_files(
            self._hashes(keys_df), list(self._filters().values())
        )
        return self.merge(self._matching(self._candidates(files), keys_df, "left_semi"))

    def add(self, df: DataFrame, batch_id: int = NO_BATCH) -> None:
        """Upsert rows without looking up existing keys. A micro-batch is applied exactly once."""
        if not self.has_applied(batch_id):
            self._append(self.merge(df), batch_id)

    def keep_best(
        self, batch_df: DataFrame, rank: Column, complete: Transform = lambda df: df
    ) -> None:
        """Upsert only rows with a new key or a lower ``rank``, so that a replay writes nothing.

        ``merge`` must select by the same rank. ``complete`` adds columns missing from the batch.
        """
        if not self._runs():
            return self._append(complete(self.merge(batch_df)))
        filters = self._filters()
        # Cache the hashes: they are counted before the lookup, and each scan decodes the full batch.
        with (
            cached(self._hashes(batch_df).distinct()) as hashes_df,
            cached(
                lookup_hashes(hashes_df, list(filters.values()), unique=True)
            ) as hits_df,
        ):
            hits_by_file = dict(hits_df.groupBy("file").count().collect())
            existing_df, known = self._candidates(hits_by_file), hits_df.select("hash")
            if filters.keys() != self._runs().keys():
                existing_df, known = (
                    self._matching(existing_df, batch_df, "left_semi"),
                    None,
                )
            elif self._is_worth_sending(sum(hits_by_file.values())):
                known = broadcast(known)
                existing_df = self._with_hashes(existing_df, known, "left_semi")
            self._append(
                complete(self._winners(batch_df, existing_df, rank)), known=known
            )

    def overwrite(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``. Passing ``read()`` compacts all runs."""
        self._commit(self._write_run(df))

    def _is_worth_sending(self, num_hashes: int) -> bool:
        """Return whether to broadcast the hashes. A large set pays off only if it is selective."""
        selective_limit = sum(self._runs().values()) // _ROWS_PER_HASH
        return num_hashes <= min(
            _FEW_HASHES, max(rows_per_task(self.spark), selective_limit)
        )

    def _winners(
        self, batch_df: DataFrame, existing_df: DataFrame, rank: Column
    ) -> DataFrame:
        """Return the lowest-ranked batch row per key, unless an existing row ties or beats it.

        Deduplication and the comparison with existing rows share a single shuffle.
        """
        key_cols = {f"_key{i}": key for i, key in enumerate(self._keys)}
        rank_cols = key_cols | {"_rank": rank}
        old_df = existing_df.withColumns(rank_cols).select(
            *rank_cols, lit(False).alias("_new")
        )
        new_df = batch_df.withColumns(rank_cols | {"_new": lit(True)})
        combined_df = new_df.unionByName(old_df, allowMissingColumns=True)
        best_df = first_per_key(combined_df, list(key_cols), ["_rank", "_new"])
        return best_df.filter("_new").select(*batch_df.columns)

    def _split(self, runs: list[str]) -> tuple[DataFrame, DataFrame]:
        """Return the rows whose keys no later run duplicates, and the remaining rows, merged."""
        untracked_runs = [
            run for run in runs[1:] if not storage.exists(self._repeats_folder(run))
        ]
        df = union_all(self._scan(run) for run in runs if run not in untracked_runs)
        hashes_df = union_all(map(self._repeats, runs[1:]))
        hashes_df = broadcast(hashes_df) if self._has_few_repeats(runs) else hashes_df
        to_merge = [
            self._with_hashes(df, hashes_df, "left_semi"),
            *map(self._scan, untracked_runs),
        ]
        merged_df = self.merge(union_all(to_merge)).select(*self.columns)
        return self._with_hashes(df, hashes_df, "left_anti"), merged_df

    def _unreplaced(self, runs: list[str]) -> DataFrame:
        """Return the rows that no later run replaces, scanning each run once."""
        df = self._scan(runs[0]) if runs else self._nothing()
        # Hashes can collide, so drop a row only if its full key also matches.
        is_replaced = (self._hash == col("_other")) & array_contains("_keys", self._key)
        for run in runs[1:]:
            if self._tally(run)["hashes"]:
                replaced_keys_df = broadcast(self._listed(run).toDF("_other", "_keys"))
                df = df.join(replaced_keys_df, is_replaced, "left_anti")
            df = df.union(self._scan(run))
        return df

    def _append(
        self, df: DataFrame, batch_id: int = NO_BATCH, known: DataFrame | None = None
    ) -> None:
        """Write ``df`` as a new run, compact if needed, and commit.

        Pass ``known`` only for rows that are certain to supersede the stored ones. It holds every
        key ``hash`` that the new and stored rows may share.
        """
        new_run = self._write_run(df, known)
        if not new_run and batch_id == NO_BATCH and self._runs():
            return
        runs = self._runs() | new_run
        names, sizes = list(runs), list(runs.values())
        for start, size in enumerate(sizes):
            if sum(sizes[start + 1 :]) >= _GROWTH_FACTOR * size:
                merged_df = self.merge(union_all(map(self._scan, names[start:])))
                is_tracked = start > 0 and all(map(self._tally, names[start:]))
                hashes_df = (
                    union_all(map(self._repeats, names[start:])) if is_tracked else None
                )
                compacted_run = self._write_run(merged_df, hashes_df)
                runs = {name: runs[name] for name in names[:start]} | compacted_run
                break
        self._commit(runs, batch_id)

    def _write_run(
        self, df: DataFrame, known: DataFrame | None = None
    ) -> dict[str, int]:
        """Write a run with its key filter and replaced keys.

        Return ``{run name: row count}``, or an empty dict if there are no rows.
        """
        folder = storage.NewFolder(self.folder, "run")
        run = folder.name
        output_df = df.select(*self.columns)
        metrics = Observation()
        count_col = F.count("*").alias("rows")
        grouped_df = rebalance(output_df, self._partitions, self._alike).observe(
            metrics, count_col
        )
        writer = grouped_df.write.option("maxRecordsPerFile", rows_per_task(self.spark))
        writer.parquet(folder.uri, partitionBy=self._partitions, compression="snappy")
        if not (count := metrics.get["rows"]):
            folder.discard()
            return {}
        run_df = self._scan(run)
        if self._filtered:
            file = substring_index(
                "_metadata.file_path", "/", -2 - len(self._partitions)
            )
            self._filter(run, count).write(
                run_df.select(self._hash, file).toDF("hash", "file")
            )
        if known is not None:
            self._write_repeats(run, self._with_hashes(run_df, known, "left_semi"))
        return {run: count}

    def _write_repeats(self, run: str, df: DataFrame) -> None:
        """Write the keys of the rows that replace stored ones, along with hash and key counts."""
        metrics = Observation()
        num_keys = coalesce(F.sum(F.size("keys")), lit(0)).alias("keys")
        keys_df = self._keys_by_hash(df).observe(
            metrics, F.count("*").alias("hashes"), num_keys
        )
        keys_df.write.parquet(self._repeats_folder(run))
        storage.write_json(self._tally_file(run), metrics.get)

    def _repeats_folder(self, run: str) -> str:
        return f"{self.folder}/{run}/_repeats/keys"

    def _tally_file(self, run: str) -> str:
        return f"{self.folder}/{run}/_repeats/tally.json"

    def _tally(self, run: str) -> dict[str, int] | None:
        """Return a run's counts of replaced ``hashes`` and ``keys``, or None if not tracked."""
        return storage.read_json(self._tally_file(run))

    def _keys_by_hash(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self._hash.alias("hash")).agg(
            collect_list(self._key).alias("keys")
        )

    def _listed(self, run: str) -> DataFrame:
        reader = self.spark.read.schema(self._keys_by_hash(self._nothing()).schema)
        return reader.parquet(storage.literal_path(self._repeats_folder(run)))

    def _repeats(self, run: str) -> DataFrame:
        """Return the ``hash`` of each key that a run may share with earlier runs.

        If the run does not track its replaced keys, this is every key in the run.
        """
        if not storage.exists(self._repeats_folder(run)):
            return self._hashes(self._scan(run))
        return self._listed(run).select("hash")

    def _has_few_repeats(self, runs: list[str]) -> bool:
        run_stats = [self._tally(run) for run in runs[1:]]
        return (
            all(run_stats)
            and sum(stats["hashes"] for stats in run_stats) <= _FEW_HASHES
        )

    def _has_few_replacements(self, runs: list[str]) -> bool:
        """Return whether reads can skip the merge: replaced keys are few and unique in each run."""
        run_stats = [self._tally(run) for run in runs[1:]]
        if not all(stats and stats["keys"] == stats["hashes"] for stats in run_stats):
            return False
        return (
            sum(stats["keys"] for stats in run_stats) * _HASHES_PER_KEY <= _FEW_HASHES
        )

    def _filters(self) -> dict[str, KeyFilter]:
        filters = {
            run: self._filter(run, row_count) for run, row_count in self._runs().items()
        }
        return {
            run: key_filter
            for run, key_filter in filters.items()
            if key_filter.exists()
        }

    def _candidates(self, files: Collection[str]) -> DataFrame:
        """Scan the files matched by the key filters, plus every run that has no filter."""
        filters = self._filters()
        scans = [self._scan(run) for run in self._runs().keys() - filters]
        scans += [
            self._scan(run, [f for f in files if f.startswith(run)]) for run in filters
        ]
        return union_all([self._nothing(), *scans])

    def _filter(self, run: str, row_count: int) -> KeyFilter:
        return KeyFilter(f"{self.folder}/{run}/_filter/keys", row_count)

    def _scan(self, run: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read a whole run, or only the given files from it."""
        if not (paths := [run] if files is None else files):
            return self._nothing()
        reader = self.spark.read.schema(to_ddl(self.columns))
        uris = [storage.literal_path(f"{self.folder}/{path}") for path in paths]
        df = reader.option("basePath", f"{self.folder}/{run}").parquet(*uris)
        return df.select(*self.columns)

    def _nothing(self) -> DataFrame:
        return empty_table(self.spark, self.columns)

    def _hashes(self, df: DataFrame) -> DataFrame:
        return df.select(self._hash.alias("hash"))

    def _with_hashes(self, df: DataFrame, hashes_df: DataFrame, how: str) -> DataFrame:
        return df.join(hashes_df.toDF("_other"), self._hash == col("_other"), how)

    def _matching(self, df: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        keys_df = other_df.select(self._key.alias("_other")).distinct()
        return df.join(keys_df, self._key == col("_other"), how)

    def _runs(self, version: int | None = None) -> dict[str, int]:
        return self._state(version)["runs"]

    @property
    def _log(self) -> str:
        return f"{self.folder}/_commits"

    def _commit_file(self, version: int) -> str:
        return f"{self._log}/{version:012d}.json"

    def _commit(self, runs: dict[str, int], batch_id: int = NO_BATCH) -> None:
        previous = self._state()
        version = previous["version"] + 1
        batch_id = max(batch_id, previous["batch_id"])
        state = {"version": version, "batch_id": batch_id, "runs": runs}
        storage.write_json(self._commit_file(version), state)

    def _state(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version == 0:
            return {"version": 0, "batch_id": NO_BATCH, "runs": {}}
        return storage.read_json(self._commit_file(version))
