"""Reading the raw roster and employment module into stable, typed columns.

``harmonize`` checks a source's header against the expected schema before
any data is read (``df.schema`` only touches file footers), renames the
country's columns to the stable names, casts them, and adds absent optional
columns as typed NULLs so that every output schema stays fixed.  Column
pruning happens here: only the listed columns reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..config import (
    DEFAULT_CONFIG,
    EMPLOYMENT_OPTIONAL,
    EMPLOYMENT_SCHEMA,
    ROSTER_OPTIONAL,
    ROSTER_SCHEMA,
    SurveyConfig,
)


class MissingColumnsError(ValueError):
    """Raised once, naming every required column a source lacks."""

    def __init__(self, source: str, missing: list[str]):
        self.source = source
        self.missing = missing
        super().__init__(f"{source}: missing required columns: {', '.join(missing)}")


def check_columns(df: DataFrame, schema: T.StructType, optional: Iterable[str] = (), rename: Mapping | None = None, source: str = "source") -> None:
    """Raise one error listing all required columns absent from ``df`` (exact names)."""
    rename = dict(rename or {})
    present = set(df.columns)
    inverse = {dst: src for src, dst in rename.items()}
    missing = [
        f.name
        for f in schema.fields
        if f.name not in optional and inverse.get(f.name, f.name) not in present
    ]
    if missing:
        raise MissingColumnsError(source, missing)


def harmonize(
    df: DataFrame,
    schema: T.StructType,
    rename: Mapping | None = None,
    optional: Iterable[str] = (),
    nan_as_null: bool = False,
    source: str = "source",
    out_names: Mapping | None = None,
) -> DataFrame:
    """Project a raw source onto ``schema``: rename, cast, and fill absent optionals.

    ``rename`` maps a source column to its stable name; ``out_names`` renames
    stable names on output (the roster's ``M1`` becomes ``m1`` to align with
    the module).  Double columns lose NaN when ``nan_as_null`` is set.
    """
    rename = dict(rename or {})
    out_names = dict(out_names or {})
    optional = set(optional)
    check_columns(df, schema, optional, rename, source)
    inverse = {dst: src for src, dst in rename.items()}
    present = set(df.columns)
    exprs = []
    for f in schema.fields:
        src = inverse.get(f.name, f.name)
        name = out_names.get(f.name, f.name)
        sql_type = f.dataType.simpleString()
        if src in present:
            e = f"CAST(`{src}` AS {sql_type})"
            if nan_as_null and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                e = f"nanvl({e}, CAST(NULL AS {sql_type}))"
        else:
            e = f"CAST(NULL AS {sql_type})"
        exprs.append(f"{e} AS `{name}`")
    # One SQL projection: a single call builds all columns, however many there are.
    return df.selectExpr(*exprs)


def harmonize_roster(df: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG, align_key: bool = True) -> DataFrame:
    """Roster with stable names; ``M1`` becomes ``m1`` to match the module's key."""
    return harmonize(
        df,
        ROSTER_SCHEMA,
        cfg.roster_rename,
        ROSTER_OPTIONAL,
        source="roster",
        out_names={"M1": "m1"} if align_key else None,
    )


def harmonize_employment(df: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Module pruned to the used columns, with NaN turned into NULL."""
    return harmonize(
        df, EMPLOYMENT_SCHEMA, cfg.employment_rename, EMPLOYMENT_OPTIONAL, nan_as_null=True, source="employment"
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_roster(spark: SparkSession, data_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG, align_key: bool = True) -> DataFrame:
    return harmonize_roster(read_table(spark, data_dir, "roster"), cfg, align_key)


def load_employment(spark: SparkSession, data_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    return harmonize_employment(read_table(spark, data_dir, "employment"), cfg)


# Reference SQL (DuckDB) -------------------------------------------------------------

HARMONIZE_ROSTER_SQL = """
SELECT country, wave, hh1, hh2, M1 AS m1, hhsize, hhweight, Region, departement, milieu_etendu, MILIEU,
       M2, M3, M4, M25, M13, M15, M16a, M20a, M19a, collected_at
FROM roster
"""

LANDED_ROSTER_SQL = """
SELECT country, wave, hh1, hh2, M1, hhsize, hhweight, Region, departement, milieu_etendu, MILIEU,
       M2, M3, M4, M25, M13, M15, M16a, M20a, M19a, collected_at
FROM roster
"""


def _landed_employment_sql() -> str:
    cols = []
    for f in EMPLOYMENT_SCHEMA.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return f"SELECT {', '.join(cols)} FROM employment"


LANDED_EMPLOYMENT_SQL = _landed_employment_sql()

LANDED_UPLOADS_SQL = """
SELECT country, wave, hh1, hh2, m1, sitac, AP3, CASE WHEN isnan(AP10C) THEN NULL ELSE AP10C END AS AP10C,
       AP13A, CASE WHEN isnan(AP13B) THEN NULL ELSE AP13B END AS AP13B, collected_at
FROM employment
"""
