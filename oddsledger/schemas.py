"""Schemas of the source tables and the five published tables."""

from dataclasses import dataclass

import pyarrow as pa

Columns = dict[str, str]

# The ``bar_period`` value of daily bars in the source and in a release.
SOURCE_DAILY_PERIOD = "1 day"
PUBLISHED_DAILY_PERIOD = "1d"

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
}


def parse_columns(ddl: str) -> Columns:
    """Parse a flat ``"name type, name type"`` DDL string into an ordered name-to-type mapping."""
    return dict(column.split() for column in ddl.split(","))


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


def to_arrow_schema(columns: Columns) -> pa.Schema:
    return pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns.items()])


SOURCE_TABLES = {
    "prediction_markets": parse_columns(
        """market_id string, title string, category string, market_kind string,
        resolution_rule string, resolves_at_planned bigint, total_volume_usd double,
        created_at string, natural_id string"""
    ),
    "prediction_outcomes": parse_columns(
        """instrument_id string, market_id string, label string, payoff_on_resolve double,
        sort_order int"""
    ),
    "provider_market_ids": parse_columns(
        "market_id string, external_id_kind string, external_id_value string"
    ),
    "provider_instrument_ids": parse_columns(
        "instrument_id string, external_id_kind string, external_id_value string"
    ),
    "price_bars": parse_columns(
        """price_bar_id string, instrument_id string, observed_at bigint, source_timestamp bigint,
        received_at bigint, released_at bigint, bar_period string, open double, high double,
        low double, close double, volume double, currency string, manifest_id string,
        schema_version int, normalizer_version string"""
    ),
    "resolutions": parse_columns(
        """resolution_id string, market_id string, resolved_at bigint, released_at bigint,
        received_at bigint, winning_outcome_instrument_id string, resolution_source string,
        evidence_uri string, schema_version int, normalizer_version string, manifest_id string"""
    ),
    "trades": parse_columns(
        """trade_id string, instrument_id string, observed_at bigint, source_timestamp bigint,
        received_at bigint, released_at bigint, price double, size double, side string,
        external_trade_id string, currency string, manifest_id string, schema_version int,
        normalizer_version string"""
    ),
}

# All input tables: the seven source tables plus the price polls from the live feed.
INPUT_TABLES = SOURCE_TABLES | {
    "price_polls": parse_columns(
        """poll_id bigint, instrument_id string, polled_at timestamp, received_at timestamp,
        last_price string"""
    )
}

OUTCOME_FIELDS = parse_columns(
    "instrument_id string, label string, payoff_on_resolve double, sort_order int"
)
RESOLUTION_FIELDS = parse_columns(
    """resolution_id string, resolved_at string, released_at string, received_at string,
    winning_outcome_instrument_id string, resolution_source string, evidence_uri string,
    schema_version int, normalizer_version string"""
)
LICENSE_FIELDS = parse_columns(
    """usage_rights string, redistribution_allowed string, attribution_required boolean,
    attribution_text string, commercial_use_allowed boolean"""
)

# Columns stored as nested values in JSON Lines and as JSON strings in Parquet.
NESTED_TYPES = {
    "external_ids": "map<string, string>",
    "outcomes": f"array<struct<{to_ddl(OUTCOME_FIELDS)}>>",
    "license": f"struct<{to_ddl(LICENSE_FIELDS)}>",
    "resolution": f"struct<{to_ddl(RESOLUTION_FIELDS)}>",
}


@dataclass(frozen=True)
class PublishedTable:
    """A published table's stored schema, source table, file sort order, key and timestamp columns.

    The first column in ``times`` is the event time, which determines a fact row's month partition.
    """

    columns: Columns
    origin: str
    order: tuple[str, ...]
    key: tuple[str, ...]
    times: tuple[str, ...] = ()

    @property
    def event_time(self) -> str:
        return self.times[0]

    @property
    def json_columns(self) -> list[str]:
        return [name for name in self.columns if name in NESTED_TYPES]


PUBLISHED_TABLES = {
    "markets": PublishedTable(
        parse_columns(
            """market_id string, venue string, title string, category string, market_kind string,
            status string, resolution_rule string, resolves_at_planned string, created_at string,
            total_volume_usd double, derived boolean, external_ids string, outcomes string,
            license string, resolution string"""
        ),
        origin="prediction_markets",
        order=("created_at", "market_id"),
        key=("market_id",),
    ),
    "outcomes": PublishedTable(
        parse_columns(
            """instrument_id string, market_id string, venue string, label string,
            payoff_on_resolve double, derived boolean, sort_order int, license string"""
        ),
        origin="prediction_outcomes",
        order=("market_id", "sort_order", "instrument_id"),
        key=("instrument_id",),
    ),
    "candles_1d": PublishedTable(
        parse_columns(
            """instrument_id string, market_id string, outcome_label string, venue string,
            bar_period string, currency string, derivation_method string,
            normalizer_version string, manifest_id string, observed_at bigint,
            source_timestamp bigint, received_at bigint, released_at bigint, open double,
            high double, low double, close double, volume double, derived boolean,
            schema_version int, external_ids string, license string"""
        ),
        origin="price_bars",
        order=("instrument_id", "observed_at"),
        key=("instrument_id", "observed_at", "bar_period"),
        times=("observed_at", "source_timestamp", "received_at", "released_at"),
    ),
    "resolutions": PublishedTable(
        parse_columns("""resolution_id string, market_id string, venue string,
            winning_outcome_instrument_id string, winning_outcome_label string,
            resolution_source string, evidence_uri string, normalizer_version string,
            manifest_id string, resolved_at bigint, released_at bigint, received_at bigint,
            schema_version int, external_ids string, license string"""),
        origin="resolutions",
        order=("resolved_at", "resolution_id"),
        key=("resolution_id",),
        times=("resolved_at", "released_at", "received_at"),
    ),
    "trades": PublishedTable(
        parse_columns(
            """trade_id string, instrument_id string, market_id string, outcome_label string,
            venue string, side string, external_trade_id string, currency string,
            derivation_method string, normalizer_version string, manifest_id string,
            observed_at bigint, source_timestamp bigint, received_at bigint, released_at bigint,
            price double, size double, derived boolean, schema_version int, external_ids string,
            license string"""
        ),
        origin="trades",
        order=("observed_at", "trade_id"),
        key=("external_trade_id",),
        times=("observed_at", "source_timestamp", "received_at", "released_at"),
    ),
}

FACT_TABLES = tuple(name for name, table in PUBLISHED_TABLES.items() if table.times)


def resolve_table_names(table: str | None) -> list[str]:
    """Return ``[table]``, or all published table names if None. Raise ValueError if unknown."""
    if table is None:
        return list(PUBLISHED_TABLES)
    if table not in PUBLISHED_TABLES:
        raise ValueError(
            f"unknown table {table!r}; choose from {', '.join(PUBLISHED_TABLES)}"
        )
    return [table]


def get_published_table(table: str) -> PublishedTable:
    return PUBLISHED_TABLES[resolve_table_names(table)[0]]
