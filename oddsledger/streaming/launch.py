"""Start a streaming job by name, reading from its source tables' landing folders."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddsledger.sources.tables import Sources, read_source_stream
from oddsledger.streaming.monitors import MarketStatus, MomentumSignal, QualityMonitor
from oddsledger.streaming.publishing import TradePublisher
from oddsledger.streaming.sinks import StreamJob
from oddsledger.streaming.tape import (
    HourlyBarAggregator,
    MarkDetector,
    PostSettlementTradeDetector,
)

# Maps each job name to its class and the source tables it consumes.
STREAMS = {
    "publish_trades": (TradePublisher, ["trades"]),
    "marks_from_polls": (MarkDetector, ["price_polls"]),
    "hourly_bars": (HourlyBarAggregator, ["trades"]),
    "trades_after_resolution": (PostSettlementTradeDetector, ["trades", "resolutions"]),
    "market_status": (MarketStatus, ["resolutions"]),
    "momentum_signal": (MomentumSignal, ["price_bars"]),
    "quality_monitor": (QualityMonitor, ["price_bars"]),
}
_JOBS_WITHOUT_CATALOG = (MarkDetector, HourlyBarAggregator)


def launch_stream(
    spark: SparkSession,
    name: str,
    input_folder: str,
    folder: str,
    catalog: Sources | None = None,
    every: str | None = None,
) -> tuple[StreamJob, StreamingQuery]:
    """Start the named job, streaming from ``input_folder/TABLE`` with its state in ``folder``."""
    job_class, tables = STREAMS[name]
    inputs = [
        read_source_stream(spark, f"{input_folder}/{table}", table) for table in tables
    ]
    if job_class not in _JOBS_WITHOUT_CATALOG:
        if catalog is None:
            raise ValueError(f"{name} needs the catalog of markets and outcomes")
        inputs.append(catalog)
    job = job_class(spark, folder)
    return job, job.start(*inputs, every=every)
