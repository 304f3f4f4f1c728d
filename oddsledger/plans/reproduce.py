"""The whole way in one call: from the sources to a plain release, and from its files to results."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddsledger.config import DEFAULT_CONFIG, ReleaseConfig
from oddsledger.operators.relational import union_with_label
from oddsledger.plans import backtests, calibration, overview
from oddsledger.plans.publish import publish_release, release_id
from oddsledger.schemas import PUBLISHED_TABLES
from oddsledger.session import new_scratch_folder, create_metadata_df
from oddsledger.sources.layout import month_folder_path
from oddsledger.sources.monthly import MonthlyTable
from oddsledger.sources.tables import SourceLike, Sources

# Each standard analysis, and the columns that name, count and sum up one of its rows.
ANALYSES = {
    overview.top_markets: ("market_id", "rank", "volume_m_usd"),
    calibration.calibration_curve: ("bin", "n_markets", "yes_rate"),
    overview.outcomes_by_category: ("category", "resolved_markets", "yes_pct"),
    overview.monthly_coverage: ("month", "bar_count", "unique_markets"),
    backtests.momentum_backtest: ("market_id", "n_days", "cumulative_return"),
}


class Findings(NamedTuple):
    """A release's id, if it has one, its rows per month folder, and each analysis in full."""

    release_id: str | None
    folders: DataFrame
    analyses: dict[str, DataFrame]

    def summary(self) -> DataFrame:
        """One table to compare two reproductions by: ``section``, ``item``, ``n`` and ``value``."""

        def section(rows: DataFrame, item: str, count: str, value: str) -> DataFrame:
            return rows.selectExpr(
                f"{item} AS item", f"bigint({count}) AS n", f"double({value}) AS value"
            )

        sections = {"folders": section(self.folders, "folder", "row_count", "NULL")}
        for job, columns in ANALYSES.items():
            sections[job.__name__] = section(self.analyses[job.__name__], *columns)
        return union_with_label("section", sections)


def _count_rows_per_folder(spark: SparkSession, release: str) -> DataFrame:
    tables = {
        name: MonthlyTable.parquet(spark, release, name) for name in PUBLISHED_TABLES
    }
    months = [
        (name, period, f"{name}/{month_folder_path(period, table.is_plain())}")
        for name, table in tables.items()
        for period in table.periods()
    ]
    folders = create_metadata_df(
        spark, months, "table_name string, period string, folder string"
    )
    rows = union_with_label(
        "table_name",
        {name: own.read().select("period") for name, own in tables.items()},
    )
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("row_count"))
    return counts.join(folders, rows.columns).select("folder", "row_count")


def analyse_release(spark: SparkSession, release: str) -> Findings:
    """Run the standard analyses on one venue's release, whoever wrote it, from its files alone."""
    published = Sources.from_release(spark, release)
    analyses = {job.__name__: job(spark, published) for job in ANALYSES}
    return Findings(
        release_id(spark, release), _count_rows_per_folder(spark, release), analyses
    )


def reproduce_dataset(
    spark: SparkSession,
    source: SourceLike,
    out: str | None = None,
    cutoff: int | None = None,
    config: ReleaseConfig = DEFAULT_CONFIG,
) -> Findings:
    """Publish the sources into plain ``TABLE/YYYY/MM`` folders, then analyse what was published.

    Facts after the ``cutoff`` are in no file, so no analysis can see them. After a stop, the same
    call finishes the release without rewriting a complete month.
    """
    out = out or new_scratch_folder(spark, "release")
    publish_release(spark, source, out, cutoff, config, plain=True)
    return analyse_release(spark, f"{out}/{config.venue}")
