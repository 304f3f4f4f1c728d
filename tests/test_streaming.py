"""Tests that streaming jobs handle out-of-order rows and recover from a failure before commit."""

import json
from datetime import UTC, date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from oddsledger.sources.tables import read_source_stream
from oddsledger.streaming.monitors import MarketStatus, MomentumSignal, QualityMonitor
from oddsledger.streaming.publishing import LineConverter, TradePublisher
from oddsledger.streaming.sinks import StreamJob
from oddsledger.streaming.tape import (
    HourlyBarAggregator,
    MarkDetector,
    PostSettlementTradeDetector,
)
from tests.support import (
    DAY,
    FEBRUARY,
    JANUARY,
    make_binary_market,
    make_input_table,
    collect_sorted_rows,
    make_market_sources,
)

MARKET = make_binary_market(
    "m", [0.25, 0.25, 0.5, 0.75], [FEBRUARY - 10, FEBRUARY + 5 * DAY]
)


class LandingZone:
    """Input directories for file streams, one per source table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def deliver(self, table: str, *rows: dict):
        """Write the rows to a new Parquet file and return a stream over all the table's files."""
        folder = self.folder / table
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_input_table(table, list(rows)),
            folder / f"{next(self.numbers)}.parquet",
        )
        return read_source_stream(self.spark, str(folder), table)


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path / "inbox")


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture(scope="module")
def catalog(spark):
    return make_market_sources(spark, MARKET, make_binary_market("open", [], []))


@pytest.fixture
def drain(monkeypatch):
    """Return a runner that fails a job between batch write and checkpoint commit, then restarts it."""
    original_start = StreamJob._start

    def start_with_failure(job, stream, apply_batch, *args, **kwargs):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise RuntimeError("stopped on purpose")

        return original_start(job, stream, apply_then_fail, *args, **kwargs)

    def run_with_restart(job, *inputs):
        with monkeypatch.context() as patch:
            patch.setattr(StreamJob, "_start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                job.start(*inputs).awaitTermination()
        job.start(*inputs).awaitTermination()

    return run_with_restart


def trade(trade_id: str, timestamp: int, **columns) -> dict:
    defaults = {
        "instrument_id": "m-yes",
        "observed_at": timestamp,
        "received_at": timestamp,
        "price": 0.5,
    }
    return defaults | {"trade_id": trade_id} | columns


def test_earlier_received_duplicate_replaces_published_trade_in_same_month(
    spark, inbox, state, catalog, drain
):
    job = TradePublisher(spark, state)
    event_key = {"external_trade_id": "mark-1"}
    initial_trades = trade("t1", JANUARY + 9, **event_key), trade(
        "t2", FEBRUARY, **event_key
    )
    drain(job, inbox.deliver("trades", *initial_trades), catalog)
    drain(job, inbox.deliver("trades", trade("t3", JANUARY, **event_key)), catalog)
    assert collect_sorted_rows(
        job.read(), "trade_id", "period", "market_id", "derived", "external_ids"
    ) == [
        ("t2", "2024-02", "m", True, "{}"),
        ("t3", "2024-01", "m", True, "{}"),
    ]


def test_jsonl_is_converted_incrementally_and_malformed_lines_are_rejected(
    spark, tmp_path, state, drain
):
    job = LineConverter(spark, state, "candles_1d")
    for month, close in (("2024/02", "0.5"), ("2023/01", "0.5x")):
        folder = tmp_path / "raw/candles_1d" / month
        folder.mkdir(parents=True)
        # Synthetic lines: one complete, one blank and one truncated.
        (folder / "data.jsonl").write_text(json.dumps({"close": close}) + '\n\n{"clo')
        drain(job, str(tmp_path / "raw"))
    assert collect_sorted_rows(job.read(), "period", "close") == [
        ("2023-01", None),
        ("2024-02", 0.5),
    ]
    assert collect_sorted_rows(job.rejected.read(), "line") == [('{"clo',)] * 2


def test_marks_ignore_stale_duplicate_and_invalid_polls(spark, inbox, state, drain):
    def make_poll(poll_id: int, polled_at: int, price: str) -> dict:
        epoch_seconds = {"polled_at": polled_at, "received_at": 100 + poll_id}
        timestamps = {
            name: datetime.fromtimestamp(seconds, UTC)
            for name, seconds in epoch_seconds.items()
        }
        return timestamps | {
            "poll_id": poll_id,
            "instrument_id": "i",
            "last_price": price,
        }

    job = MarkDetector(spark, state)
    drain(
        job,
        inbox.deliver(
            "price_polls", make_poll(1, 10, "0.5"), make_poll(2, 30, "0.5000")
        ),
    )
    later_polls = (
        make_poll(3, 20, "0.9"),
        make_poll(4, 30, "0.9"),
        make_poll(5, 90, "0.6x"),
        *[make_poll(6, 40, "0.7")] * 2,
    )
    drain(
        job,
        inbox.deliver(
            "price_polls",
            *later_polls,
            make_poll(7, 40, "0.8"),
            make_poll(8, 50, "0.8"),
        ),
    )
    assert collect_sorted_rows(job.read()) == [
        (1, "i", 10, 101, 0.5, None),
        (6, "i", 40, 106, 0.7, 0.5),
        (8, "i", 50, 108, 0.8, 0.7),
    ]


def test_late_trade_updates_hourly_bar_within_allowed_lateness(
    spark, inbox, state, drain
):
    job = HourlyBarAggregator(spark, state)
    drain(
        job, inbox.deliver("trades", trade("t1", JANUARY + 50), trade("t2", FEBRUARY))
    )
    late = trade("t3", JANUARY, received_at=JANUARY + DAY, price=0.25)
    too_late = trade("t4", JANUARY, received_at=JANUARY + DAY + 1, price=0.1)
    drain(
        job, inbox.deliver("trades", late, too_late, trade("t5", JANUARY, price=None))
    )
    assert collect_sorted_rows(job.read()) == [
        ("m-yes", JANUARY, 0.25, 0.5, 0.25, 0.5, 2),
        ("m-yes", FEBRUARY, 0.5, 0.5, 0.5, 0.5, 1),
    ]
    assert collect_sorted_rows(job.unusable.read(), "trade_id") == [("t4",), ("t5",)]


def test_market_status_uses_earliest_resolution_even_if_it_arrives_last(
    spark, inbox, state, catalog, drain
):
    job, (first, second) = MarketStatus(spark, state), MARKET["resolutions"]
    drain(
        job,
        inbox.deliver("resolutions", second, second | {"market_id": "unknown"}),
        catalog,
    )
    drain(job, inbox.deliver("resolutions", first), catalog)
    assert collect_sorted_rows(job.read()) == [
        ("m", "resolved", 2, "m-r0", FEBRUARY - 10, "m-yes", "Yes"),
        ("open", "open", 0, None, None, None, None),
    ]


def test_momentum_signal_uses_latest_bars_regardless_of_arrival_order(
    spark, inbox, state, catalog, drain
):
    job = MomentumSignal(spark, state, sma_window=3)
    bars = MARKET["price_bars"]
    drain(job, inbox.deliver("price_bars", bars[3], bars[0]), catalog)
    assert collect_sorted_rows(job.read()) == [
        ("m", 2, JANUARY + 3 * DAY, 0.75, None, 0)
    ]
    drain(job, inbox.deliver("price_bars", bars[1], bars[2]), catalog)
    assert collect_sorted_rows(job.read()) == [
        ("m", 4, JANUARY + 3 * DAY, 0.75, 0.5, 1)
    ]


def test_quality_monitor_counts_defects_once_by_arrival_date(
    spark, inbox, state, catalog, drain
):
    job = QualityMonitor(spark, state)
    bar = MARKET["price_bars"][0]
    drain(
        job,
        inbox.deliver("price_bars", bar | {"close": 2.0, "released_at": 0}),
        catalog,
    )
    orphan = bar | {"instrument_id": "unknown", "released_at": FEBRUARY}
    drain(job, inbox.deliver("price_bars", orphan), catalog)
    assert collect_sorted_rows(job.read()) == [(date(1970, 1, 1), 2, 1, 1, 2, 1, 1)]


def test_trades_join_resolutions_regardless_of_arrival_order(
    spark, inbox, state, catalog, drain
):
    job = PostSettlementTradeDetector(spark, state)
    settled_at = FEBRUARY - 10
    batches = [
        ([trade("before", settled_at - 1), trade("at", settled_at)], []),
        ([trade("next month", settled_at + 20)], MARKET["resolutions"]),
        ([trade("last", settled_at + DAY), trade("after", settled_at + DAY + 1)], []),
    ]
    for trades, resolutions in batches:
        streams = inbox.deliver("trades", *trades), inbox.deliver(
            "resolutions", *resolutions
        )
        drain(job, *streams, catalog)
    assert collect_sorted_rows(
        job.read(), "trade_id", "resolution_id", "seconds_after", "on_winner"
    ) == [
        ("at", "m-r0", 0, True),
        ("last", "m-r0", DAY, True),
        ("next month", "m-r0", 20, True),
    ]


def test_resolution_join_prunes_day_partitions_outside_its_window(
    spark, inbox, state, catalog, tmp_path
):
    job = PostSettlementTradeDetector(spark, state)
    settled_at = FEBRUARY + 5 * DAY
    daily_trades = [trade(f"t{day}", FEBRUARY + day * DAY) for day in range(20)]
    streams = inbox.deliver("trades", *daily_trades), inbox.deliver("resolutions")
    job.start(*streams, catalog).awaitTermination()
    window_partitions = {
        f"day_number={settled_at // DAY + offset}" for offset in (0, 1)
    }
    pruned_files = [
        f
        for f in (tmp_path / "state/trades").rglob("*.parquet")
        if not window_partitions & set(f.parts)
    ]
    for file in pruned_files:
        # Corrupt the file so the batch fails if its partition is not pruned.
        file.write_bytes(b"not Parquet")
    inbox.deliver("resolutions", MARKET["resolutions"][1])
    job.start(*streams, catalog).awaitTermination()
    assert len(pruned_files) == 18 and collect_sorted_rows(job.read(), "trade_id") == [
        ("t5",),
        ("t6",),
    ]
