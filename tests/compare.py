"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

from datetime import date

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "vote_messages", "rating_messages", "board_messages", "board_positions", "title_state", "events", "lineitem",
]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def normalise(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(type).eq(date).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif pd.api.types.is_float_dtype(s):
            out[c] = s.astype(np.float32).astype(np.float64)
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
        elif pd.api.types.is_integer_dtype(s):
            out[c] = s.astype("Int64")
    return out.sort_values(columns, na_position="first").reset_index(drop=True)


def assert_same_rows(spark_df, data_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    g, w = normalise(got, columns), normalise(want, columns)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    pd.testing.assert_frame_equal(g, w, check_dtype=False)
    return len(g)
