"""Row comparison and small-table builders shared by the tests.

The builders fill made-up roster and module rows for hand-written cases.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

import duckdb
import pandas as pd

from rosterflow.config import EMPLOYMENT_SCHEMA, ROSTER_SCHEMA

TABLES = ("roster", "employment", "published_figures", "value_labels")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        if isinstance(v, float):
            return None if math.isnan(v) else round(v, 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    return str(v) if not isinstance(v, (bool, float)) else v


def canonical_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_cell(v) for v in r) for r in pdf.astype(object).itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, oracle: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(oracle.columns), (list(got.columns), list(oracle.columns))
    a, b = canonical_rows(got), canonical_rows(oracle)
    assert len(a) == len(b), (len(a), len(b))
    mismatched = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatched, mismatched[:3]


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


def roster_frame(spark, rows: list[dict]):
    """A roster DataFrame from partial rows; unspecified columns are NULL."""
    names = [f.name for f in ROSTER_SCHEMA.fields]
    defaults = {"collected_at": ts("2019-02-01 10:00:00"), "hhweight": 1.0}
    full = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, ROSTER_SCHEMA)


def employment_frame(spark, rows: list[dict]):
    """An employment DataFrame from partial rows; unspecified columns are NULL."""
    names = [f.name for f in EMPLOYMENT_SCHEMA.fields]
    defaults = {"collected_at": ts("2019-02-02 10:00:00")}
    full = [tuple({**defaults, **r}.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, EMPLOYMENT_SCHEMA)
