"""The stored tables as DuckDB views, for reference SQL."""

from __future__ import annotations

from pathlib import Path

import duckdb

TABLES = ["flux_feed", "flux_archive", "flux_uploads", "forecast_minutes", "forecast_requests", "model_params"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(data_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
