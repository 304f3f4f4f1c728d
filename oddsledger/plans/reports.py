"""Registry of the jobs that depend only on the source tables, keyed by name."""

from oddsledger.plans import (
    backtests,
    calibration,
    dynamics,
    learning,
    overview,
    point_in_time,
    reconcile,
    relations,
    source_audits,
    tape,
)

REPORTS = {
    job.__name__: job
    for job in (
        overview.top_markets,
        overview.outcomes_by_category,
        overview.resolution_timing,
        overview.monthly_coverage,
        overview.coverage_summary,
        overview.approx_coverage,
        overview.candle_gaps,
        calibration.calibration_points,
        calibration.calibration_curve,
        calibration.calibration_by_category,
        calibration.calibration_by_horizon,
        calibration.calibration_lookahead,
        backtests.backtest_universe_profile,
        backtests.momentum_signals,
        backtests.momentum_backtest,
        backtests.backtest_summary,
        backtests.backtest_leaderboard,
        backtests.backtest_window_sweep,
        backtests.backtest_walk_forward,
        backtests.backtest_to_resolution,
        backtests.backtest_portfolio_curve,
        backtests.backtest_custom_strategy,
        point_in_time.facts_known_at,
        point_in_time.catalog_known_at,
        point_in_time.daily_price_panel,
        point_in_time.trades_with_known_close,
        tape.genuine_trades,
        tape.marks_from_polls,
        tape.daily_bars_from_trades,
        tape.candles_against_tape,
        tape.approx_busiest_instruments,
        dynamics.price_jump_events,
        dynamics.category_dynamics,
        dynamics.outcome_price_sums,
        relations.linked_market_groups,
        relations.event_market_correlation,
        relations.approx_correlated_markets,
        relations.correlated_market_clusters,
        learning.learn_logistic_calibration,
        learning.learn_isotonic_calibration,
        learning.learn_outcome_forecast,
        learning.learn_market_category,
        learning.learn_price_path_clusters,
        source_audits.audit_cutoff,
        source_audits.audit_ohlc,
        source_audits.audit_point_in_time,
        source_audits.audit_duplicates,
        source_audits.duplicate_trade_clusters,
        source_audits.revised_bars,
        source_audits.conflicting_resolutions,
        source_audits.audit_foreign_keys,
        source_audits.orphan_rows,
        source_audits.bar_population,
        source_audits.audit_month_gaps,
        source_audits.audit_secrets,
        source_audits.sample_for_audit,
        source_audits.approx_release_latency,
        reconcile.audit_row_counts,
        reconcile.audit_series,
    )
}
