"""Jobs that require a cutoff, month or credential, preconfigured for the example venue."""

from pyspark.sql import DataFrame, SparkSession

from oddsledger.config import ReleaseConfig
from oddsledger.plans import (
    export,
    publish,
    reconcile,
    releases,
    reproduce,
    source_audits,
)
from oddsledger.sources.file_tree import TreeLike
from oddsledger.sources.tables import SourceLike

# 2026-06-11 16:30:16 UTC.
EXAMPLE_CUTOFF = 1781195416
# Dummy value for demonstrating the credential leak check.
EXAMPLE_CREDENTIAL = "example-service-key-0000-not-a-real-one"


def publish_release(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish all facts with an event time up to the example cutoff."""
    return publish.publish_release(spark, source, cutoff=EXAMPLE_CUTOFF)


def reproduce_dataset(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish a plain-layout release at the example cutoff and summarize it from its files only."""
    return reproduce.reproduce_dataset(spark, source, cutoff=EXAMPLE_CUTOFF).summary()


def publish_next_release(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Publish the data received by the example cutoff, then all data, and compare the releases."""
    return publish.publish_next_release(spark, source, EXAMPLE_CUTOFF)


def audit_cutoff(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the facts before and after the example cutoff."""
    return source_audits.audit_cutoff(spark, source, EXAMPLE_CUTOFF)


def audit_row_counts(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile source row counts with a trial release at the example cutoff."""
    return reconcile.audit_row_counts(spark, source, cutoff=EXAMPLE_CUTOFF)


def audit_series(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Reconcile source candle series with a trial release at the example cutoff."""
    return reconcile.audit_series(spark, source, cutoff=EXAMPLE_CUTOFF)


def export_credential_guard(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Report which exports would be aborted for leaking the example credential."""
    config = ReleaseConfig(credential=EXAMPLE_CREDENTIAL)
    return export.export_credential_guard(spark, source, config=config)


def read_release_month(spark: SparkSession, tree: TreeLike) -> DataFrame:
    """Read the February 2025 candle partition from every release."""
    return releases.read_release_month(spark, tree, "candles_1d", "2025-02")
