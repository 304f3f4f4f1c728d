"""Small synthetic source tables with many edge cases: ties, nulls, NaN and orphaned rows."""

import math
import random
import uuid
from datetime import UTC, datetime

from oddsledger.config import DEFAULT_TIMESTAMP
from oddsledger.plans.examples import EXAMPLE_CREDENTIAL, EXAMPLE_CUTOFF
from tests.support import DAY

START = DEFAULT_TIMESTAMP - 31 * DAY

_CREATION_TIMES = [
    "2025-11-30T23:30:00-02:00",
    "2025-12-01T03:00:00.123456+07:00",
    "2026-01-01T00:00:00Z",
    "2026-01-01T00:00:00.5Z",
    "2025-06-30T23:59:59",
    "2025-02-30T00:00:00Z",
    "unknown",
    "",
    None,
]
_LABEL_SETS = [
    ["Yes", "No"],
    ["Yes", "No"],
    ["YES ", "no"],
    ["Hayes", "Reyes"],
    ["Yes", None, "Nobody"],
    [],
]
_EDGE_CASE_PRICES = [None, math.nan, math.inf, 0.0, 0.0, 1.0, -0.2, 55.0]
_DELAYS = [0, 0, 60, 60, 60, 3600, 3600, DAY, DAY + 1, 9 * DAY, -5, None]
_POLLED_PRICE_STRINGS = [
    "0.5",
    "0.5000",
    " 0.5 ",
    "5.00e-01",
    ".25",
    "1",
    "0",
    "0.5x",
    "-1",
    "",
    None,
]
_ID_VALUES = ["9" * 77, "10", "9", 'quote" and \\', "é😀", "￮"]


class _RowGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def new_id(self) -> str:
        return str(uuid.UUID(int=self.random.getrandbits(128)))

    def times(self, event_column: str, event_time: int) -> dict:
        receive_delay = self.pick(_DELAYS)
        release_delay = self.pick(_DELAYS)
        return {
            event_column: event_time,
            "source_timestamp": self.pick([event_time, event_time, event_time, None]),
            "received_at": (
                None if receive_delay is None else event_time + receive_delay
            ),
            "released_at": (
                None if release_delay is None else event_time + release_delay
            ),
        }

    def price(self, base_price: float) -> float | None:
        return (
            self.pick(_EDGE_CASE_PRICES) if self.random.random() < 0.02 else base_price
        )

    def market(self) -> dict:
        return {
            "market_id": self.new_id(),
            "title": self.pick(
                ['Will "it"\nrain?', "Победа 😀", "A task-force?", "", None]
            ),
            "category": self.pick(
                ["Sports", "Sports", "sports ", "", None, "(uncategorized)"]
            ),
            "market_kind": self.pick(["binary"] * 8 + ["Binary", "scalar", None]),
            "resolves_at_planned": self.pick(
                [0, None, START + 30 * DAY, START + 45 * DAY + 7]
            ),
            "total_volume_usd": self.pick([None, math.nan, 1_125_000.0, 2e6, 2e6, 0.0]),
            "created_at": self.pick(_CREATION_TIMES),
            # A fake credential in a column that is never published.
            "natural_id": EXAMPLE_CREDENTIAL,
        }

    def outcomes(self, market_id: str) -> list[dict]:
        return [
            {
                "instrument_id": self.new_id(),
                "market_id": market_id,
                "label": label,
                "payoff_on_resolve": self.pick([1.0, None, math.nan]),
                "sort_order": self.pick([0, 1, 1, None]),
            }
            for label in self.pick(_LABEL_SETS)
        ]

    def bars(self, instrument_id: str) -> list[dict]:
        """Generate bars with gaps and duplicates, reusing a few price paths so instruments correlate."""
        path_rng = random.Random(self.pick(range(4)))
        step = self.pick([0.0, 0.02, 0.05, -0.05])
        bars = []
        for day in range(self.pick([3, 29, 45, 45, 130])):
            close = round(0.5 + step * path_rng.randint(-4, 4), 3)
            for _ in range(self.pick([0, 2] + [1] * 20)):
                observed_at = START + day * DAY + self.pick([0] * 9 + [DAY - 1])
                prices = {
                    name: self.price(close) for name in ("open", "high", "low", "close")
                }
                bar = {
                    "price_bar_id": self.new_id(),
                    "instrument_id": instrument_id,
                    "bar_period": self.pick(["1 day"] * 30 + ["1 hour", "1 Day"]),
                    "volume": self.pick([0.0, 10.0, -1.0, None]),
                }
                bars.append(bar | prices | self.times("observed_at", observed_at))
        return bars

    def resolution(
        self, market_id: str, candidate_winner_ids: list[str | None]
    ) -> dict:
        resolved_at = self.pick(
            [START + 20 * DAY, START + 40 * DAY, START + 40 * DAY, EXAMPLE_CUTOFF + 1]
        )
        return self.times("resolved_at", resolved_at) | {
            "resolution_id": self.new_id(),
            "market_id": market_id,
            "winning_outcome_instrument_id": self.pick(candidate_winner_ids),
            "evidence_uri": self.pick([None, "https://example.org/a"]),
        }

    def trade(self, instrument_ids: list[str]) -> dict:
        base_time = self.pick(
            [DEFAULT_TIMESTAMP, EXAMPLE_CUTOFF, START + 40 * DAY, START + 41 * DAY]
        )
        external_id = self.pick(["mark-", "MARK-", "fill-"]) + str(
            self.pick(range(120))
        )
        return self.times("observed_at", base_time + self.pick([-1, 0, 0, 1, 4000])) | {
            "trade_id": self.new_id(),
            "instrument_id": self.pick(instrument_ids),
            "external_trade_id": self.pick(
                [external_id, external_id, external_id, "mark-hot", None, ""]
            ),
            "price": self.price(self.pick([0.25, 0.5, 0.75])),
            "size": self.pick([0.0, 2.5, None, math.inf]),
            "side": self.pick(["buy", None]),
        }

    def poll(self, poll_id: int, instrument_ids: list[str]) -> dict:
        polled_at = START + self.pick(range(400)) / 2
        delay = self.pick([0, 1, 1, 3, 50, -2, None])
        return {
            "poll_id": poll_id,
            "instrument_id": self.pick(instrument_ids),
            "polled_at": datetime.fromtimestamp(polled_at, UTC),
            "received_at": (
                None
                if delay is None
                else datetime.fromtimestamp(polled_at + delay, UTC)
            ),
            "last_price": self.pick(_POLLED_PRICE_STRINGS),
        }

    def identifier(
        self, parent_column: str, parent_ids: list[str], id_kinds: list[str]
    ) -> dict:
        return {
            parent_column: self.pick(parent_ids),
            "external_id_kind": self.pick(id_kinds),
            "external_id_value": self.pick(_ID_VALUES),
        }


def generate_edge_case_tables(seed: int = 3) -> dict[str, list[dict]]:
    generator = _RowGenerator(seed)
    markets = [generator.market() for _ in range(40)]
    market_ids = [market["market_id"] for market in markets] + ["unknown-market"]
    outcomes = [
        outcome for market_id in market_ids for outcome in generator.outcomes(market_id)
    ]
    instrument_ids = [outcome["instrument_id"] for outcome in outcomes] + [
        "unknown-instrument"
    ]
    # Skew the data so that one instrument gets a third of the trades and polls.
    skewed_instrument_ids = instrument_ids + instrument_ids[:1] * (
        len(instrument_ids) // 2
    )

    resolutions = []
    for market_id in market_ids:
        market_instrument_ids = [
            row["instrument_id"] for row in outcomes if row["market_id"] == market_id
        ]
        candidate_winner_ids = market_instrument_ids * 6 + [
            None,
            "unknown-instrument",
            instrument_ids[0],
        ]
        num_resolutions = generator.pick([0, 1, 1, 1, 2, 3])
        resolutions += [
            generator.resolution(market_id, candidate_winner_ids)
            for _ in range(num_resolutions)
        ]
    polls = [generator.poll(poll_id, skewed_instrument_ids) for poll_id in range(600)]
    return {
        "prediction_markets": markets,
        "prediction_outcomes": outcomes,
        "provider_market_ids": [
            generator.identifier("market_id", market_ids, ["event_id", "slug", "é"])
            for _ in range(45)
        ],
        "provider_instrument_ids": [
            generator.identifier("instrument_id", instrument_ids, ["token_id", "😀"])
            for _ in range(200)
        ],
        "price_bars": [
            bar
            for instrument_id in instrument_ids
            for bar in generator.bars(instrument_id)
        ],
        "resolutions": resolutions,
        "trades": [generator.trade(skewed_instrument_ids) for _ in range(900)],
        "price_polls": polls + polls[::7],
    }
