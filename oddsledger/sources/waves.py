"""Process monthly partitions in waves (batches) to limit work lost to interruption or failure."""

import logging
from collections.abc import Callable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from oddsledger.functions.dates import year_and_month
from oddsledger.operators.secrets import is_credential_leak
from oddsledger.session import rows_per_task

WRITE_FAILURES = (PySparkException, Py4JJavaError, OSError)

_TASKS_PER_CORE_AND_WAVE = 4

logger = logging.getLogger(__name__)


def is_recoverable_failure(error: Exception) -> bool:
    """Return whether other months can still be written. Leaks and cancellations are fatal."""
    return not (is_credential_leak(error) or "SPARK_JOB_CANCELLED" in str(error))


def bisect_periods(periods: list[str]) -> list[list[str]]:
    middle = len(periods) // 2
    return [half for half in (periods[:middle], periods[middle:]) if half]


def wave_rows(spark: SparkSession) -> int:
    """Return the target row count per wave, large enough to keep every core busy."""
    return (
        _TASKS_PER_CORE_AND_WAVE
        * spark.sparkContext.defaultParallelism
        * rows_per_task(spark)
    )


def plan_waves(period_sizes: Mapping[str, int], wave_size: int) -> list[list[str]]:
    """Group consecutive months into waves, starting a new one once ``wave_size`` is reached."""
    waves, current_size = [], wave_size
    for period in sorted(period_sizes, key=year_and_month):
        if current_size >= wave_size:
            waves.append([])
            current_size = 0
        waves[-1].append(period)
        current_size += period_sizes[period]
    return waves


def run_waves(
    waves: list[list[str]],
    process_wave: Callable[[list[str]], list],
    on_failure: Callable[[str], object] | None = None,
) -> list:
    """Call ``process_wave`` on each wave in order and concatenate the returned lists.

    A failed wave is bisected and retried until the failing month is isolated. Its error is then
    raised, with all earlier months complete. If ``on_failure`` is given, it reports the month
    instead and processing continues.
    """
    results = []
    for periods in waves:
        try:
            results += process_wave(periods)
            continue
        except WRITE_FAILURES as error:
            if not is_recoverable_failure(error) or (
                len(periods) == 1 and on_failure is None
            ):
                raise
            logger.warning("%s to %s failed: %.500s", periods[0], periods[-1], error)
        if len(periods) > 1:
            results += run_waves(bisect_periods(periods), process_wave, on_failure)
        else:
            results.append(on_failure(periods[0]))
    return results
