"""Compare a Spark job's rows with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

TABLES = ("position_reports", "report_lines", "line_files")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame, float_cols: set[str]) -> list[tuple]:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if c in float_cols:
            out[c] = s.astype("float64").astype(np.float32).astype("float64")
        elif pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype("int64")
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object)
    rows = [tuple(None if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and np.isnan(v)) else
                  (int(v) if isinstance(v, (np.integer,)) else v) for v in r)
            for r in out.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def compare(spark_df, data_dir: str, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same multiset of rows (columns matched by name)."""
    got = spark_df.toPandas()
    want = duckdb_rows(data_dir, sql)
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    float_cols = {f.name for f in spark_df.schema.fields if f.dataType.typeName() in ("float", "double")}
    a, b = _normal(got, float_cols), _normal(want, float_cols)
    if a == b:
        return True, f"{len(a)} rows"
    sa, sb = set(a), set(b)
    return False, (f"{len(a)} vs {len(b)} rows; only spark: {sorted(sa - sb, key=str)[:3]}; "
                   f"only sql: {sorted(sb - sa, key=str)[:3]}")
