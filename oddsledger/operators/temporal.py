"""Point-in-time filters and as-of joins based on when data was released."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from oddsledger.functions.dates import SECONDS_PER_DAY
from oddsledger.operators.series import RUNNING_MAX, with_running_aggregate


def filter_as_of(facts: DataFrame, as_of: int) -> DataFrame:
    """Return the rows released at or before ``as_of``, excluding those with a null release time."""
    return facts.filter(col("released_at") <= as_of)


def drop_late_bars(bars: DataFrame, tolerance: int = SECONDS_PER_DAY) -> DataFrame:
    """Keep only the bars released at most ``tolerance`` seconds after they closed."""
    return bars.filter(col("released_at") <= col("observed_at") + tolerance)


def as_of_join(
    events: DataFrame,
    facts: DataFrame,
    key: str,
    event_order: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Add ``known`` to each event: the maximum struct of ``fields`` released by the event time.

    ``event_order`` is the event time column followed by tiebreakers that make the order unique.
    Both sides are unioned into one timeline per key, which avoids joining each event to every fact
    with the same key.
    """
    time_column, *tiebreakers = event_order
    releases = facts.filter(col("released_at").isNotNull()).select(
        key, col("released_at").alias(time_column), struct(*fields).alias("known")
    )
    timeline = events.unionByName(releases, allowMissingColumns=True).withColumn(
        "_is_event", col("known").isNull()
    )
    order_by = [time_column, "_is_event", *tiebreakers]
    with_running_max = with_running_aggregate(
        timeline, [key], order_by, "known", RUNNING_MAX
    )
    return with_running_max.filter("_is_event").drop("_is_event")
