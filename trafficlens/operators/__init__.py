"""DataFrame operators: rollups, ranks, matching, series, estimates, forecasts, storage."""
