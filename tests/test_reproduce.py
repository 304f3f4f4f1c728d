"""Tests for building a release from source tables and running the standard analyses on it."""

import pytest

from oddsledger.config import ReleaseConfig
from oddsledger.operators.secrets import CredentialLeakError
from oddsledger.plans import reproduce
from oddsledger.sources import storage
from tests.support import (
    DAY,
    JANUARY,
    make_binary_market,
    make_parquet_bytes,
    collect_sorted_rows,
    make_market_sources,
)


def test_analyses_use_only_published_rows(spark, tmp_path):
    cutoff = JANUARY + 5 * DAY
    early_market = make_binary_market("early", [0.2, 0.75], [cutoff])
    late_market = make_binary_market("late", [0.4] * 8, [cutoff + 1])
    sources = make_market_sources(spark, early_market, late_market)
    result = reproduce.reproduce_dataset(spark, sources, str(tmp_path), cutoff)
    assert collect_sorted_rows(result.folders) == [
        ("candles_1d/2024/01", 8),
        ("markets/1970/01", 2),
        ("outcomes/1970/01", 2),
        ("resolutions/2024/01", 1),
    ]
    assert collect_sorted_rows(result.analyses["calibration_curve"]) == [
        ("70-80%", 1, 1.0, 0.75)
    ]
    assert result.release_id in (tmp_path / "example/_release.json").read_text()


def test_credential_leak_aborts_before_any_manifest_is_written(spark, tmp_path):
    # Dummy credential, not a real secret.
    config = ReleaseConfig(credential="made-up-credential-for-this-test")
    sources = make_market_sources(
        spark, make_binary_market(config.credential, [0.5], [])
    )
    with pytest.raises(CredentialLeakError):
        reproduce.reproduce_dataset(spark, sources, str(tmp_path), config=config)
    assert not [*tmp_path.rglob("*.parquet"), *tmp_path.rglob("_manifest.json")]


@pytest.mark.parametrize(
    "rival, last",
    [
        ({"received_at": 9, "open": 0.9}, {"received_at": 10, "open": 0.1}),
        ({"received_at": 9, "open": 0.9}, {"open": 0.1}),
        ({"open": -0.3}, {"open": -0.2}),
        ({"open": 0.9}, {"open": float("nan")}),
        ({"close": 0.14}, {}),
    ],
)
def test_external_release_breaks_bar_ties_by_received_at_open_and_close(
    spark, tmp_path, rival, last
):
    yes_keys = {"instrument_id": "yes", "market_id": "m"}
    candle = yes_keys | {"observed_at": JANUARY, "close": 0.85}
    tables = {
        "markets": [{"market_id": "m", "market_kind": "binary"}],
        "outcomes": [yes_keys | {"label": "Yes"}],
        "candles_1d": [candle | {"close": 0.15} | last, candle | rival],
        "resolutions": [
            yes_keys | {"resolved_at": JANUARY, "winning_outcome_instrument_id": "yes"}
        ],
    }
    for table, rows in tables.items():
        path = tmp_path / table / "2024/01/part-0000.parquet"
        storage.write_bytes(path.as_uri(), make_parquet_bytes(table, rows))
    result = reproduce.analyse_release(spark, str(tmp_path))
    assert result.release_id is None
    assert collect_sorted_rows(result.analyses["calibration_curve"], "avg_price") == [
        (0.15,)
    ]
