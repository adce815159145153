"""The roster-module merge: key checks, the one-to-one join and its report.

A person is identified by ``country, wave, hh1, hh2, m1``.  The merge is a
full outer equi-join on that key, so persons missing from either source are
kept and marked.  A country-wave (one delivery) in which any key repeats in
either source is rejected as a whole: joining it would silently multiply
rows.  Rejection is decided from an aggregate over the keys only (with
map-side combining, so even a key repeated millions of times shuffles one
partial count per task), and the rejected set has at most one row per
country-wave, a size fixed by the survey design rather than by the data; it
is broadcast into a left anti join applied to both sides *before* the
shuffle of the big join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DELIVERY_KEYS, PERSON_KEYS

ROSTER_ONLY = "left_only"
MODULE_ONLY = "right_only"
MATCHED = "both"


def key_counts(df: DataFrame, keys: Sequence[str] = PERSON_KEYS) -> DataFrame:
    """Rows per key (one row per distinct key)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def duplicate_key_summary(df: DataFrame, keys: Sequence[str] = PERSON_KEYS, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Per ``by`` group: surplus rows (sum of n - 1 over keys) and keys seen more than once."""
    return key_counts(df, keys).groupBy(*by).agg(
        F.sum(F.col("n") - 1).cast("long").alias("surplus"),
        F.count_if(F.col("n") > 1).cast("long").alias("keys_repeated"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str] = PERSON_KEYS) -> int:
    """Surplus rows over the whole table: a key seen n times adds n - 1."""
    row = key_counts(df, keys).agg(F.sum(F.col("n") - 1).alias("s")).first()
    return int(row["s"] or 0)


def repeated_key_deliveries(*sources: DataFrame, keys: Sequence[str] = PERSON_KEYS, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Distinct ``by`` values (country-waves) in which a key repeats in any source."""
    out = None
    for src in sources:
        bad = key_counts(src.select(*keys), keys).where(F.col("n") > 1).select(*by)
        out = bad if out is None else out.unionByName(bad)
    return out.distinct()


def repeated_keys(*sources: DataFrame, names: Sequence[str] | None = None, keys: Sequence[str] = PERSON_KEYS) -> DataFrame:
    """The repeated keys themselves, with their source and row count (for reports)."""
    names = list(names or [f"source_{i}" for i in range(len(sources))])
    out = None
    for name, src in zip(names, sources):
        bad = key_counts(src.select(*keys), keys).where(F.col("n") > 1).withColumn("source", F.lit(name))
        out = bad if out is None else out.unionByName(bad)
    return out


def delivery_summary(*sources: DataFrame, keys: Sequence[str] = PERSON_KEYS, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Per ``by`` group (country-wave): rows over all sources and whether a key repeats in any source.

    Built from per-key counts (map-side combined), so one small row per
    group comes out whatever the skew.
    """
    tagged = None
    for i, src in enumerate(sources):
        t = src.select(*keys, F.lit(i).alias("__source"))
        tagged = t if tagged is None else tagged.unionByName(t)
    # One key-level shuffle for all sources; keys are counted per source.
    counts = key_counts(tagged, [*keys, "__source"])
    return counts.groupBy(*by).agg(
        F.sum("n").cast("long").alias("rows"), (F.max("n") > 1).alias("repeated")
    )


def drop_deliveries(df: DataFrame, rejected: DataFrame, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Remove rejected country-waves; the rejected set is bounded by the number of deliveries."""
    return df.join(F.broadcast(rejected), list(by), "left_anti")


DEFAULT_ROWS_PER_BUCKET = 2_000_000


def merge_one_to_one(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str] = PERSON_KEYS,
    how: str = "full",
    marker: str = "merge_status",
    reject_by: Sequence[str] | None = DELIVERY_KEYS,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    summary: DataFrame | None = None,
    suffixes: tuple[str, str] | None = None,
    bucket_by: Sequence[Column] | None = None,
) -> DataFrame:
    """One-to-one join marking each row ``both``, ``left_only`` or ``right_only``.

    Groups (``reject_by``, by default the country-wave) in which a key repeats
    on either side are dropped before the join; with ``reject_by=None`` any
    repeated key raises instead.  Key columns come out coalesced.  A non-key
    column present on both sides comes out once, with the left side's value
    for rows found on the left and the right side's otherwise; with
    ``suffixes`` both copies are kept, renamed.

    Partitioning.  Each accepted group is given ``ceil(rows / rows_per_bucket)``
    buckets by a hash of the rest of the key, or of ``bucket_by``, expressions
    over it that keep some rows together, and both sides are shuffled once on
    (group, bucket).  The bucket is a function of the key, so adding it to
    the join keys changes nothing but lets the join reuse that shuffle.  A
    group holding a large share of all rows is thus spread over many tasks,
    and a partitioned write of the result gets about one file per bucket
    instead of one per task and group.  ``summary`` (from
    :func:`delivery_summary` over the same inputs) saves recounting the keys
    when the caller already has it.
    """
    keys = list(keys)
    shared = [c for c in left.columns if c in right.columns and c not in keys]
    if shared and suffixes is not None:
        left = left.withColumnsRenamed({c: f"{c}{suffixes[0]}" for c in shared})
        right = right.withColumnsRenamed({c: f"{c}{suffixes[1]}" for c in shared})
        shared = []
    right = right.withColumnsRenamed({c: f"__right_{c}" for c in shared})
    if reject_by is None:
        dups = duplicate_keys(left, keys) + duplicate_keys(right, keys)
        if dups:
            raise ValueError(f"merge_one_to_one: {dups} surplus rows share a key; keys must be unique")
        joined = left.withColumn("__in_left", F.lit(True)).join(right.withColumn("__in_right", F.lit(True)), keys, how)
        return _mark(joined, keys, marker, shared)
    reject_by = list(reject_by)
    rest = [k for k in keys if k not in reject_by]
    if summary is None:
        summary = delivery_summary(left, right, keys=keys, by=reject_by)
    # One row per accepted group: a size fixed by the survey design, not by the data.
    buckets = F.broadcast(
        summary.where(~F.col("repeated")).select(
            *reject_by,
            F.greatest(F.lit(1), F.ceil(F.col("rows") / F.lit(float(rows_per_bucket)))).cast("long").alias("__buckets"),
        )
    )

    def bucketed(df: DataFrame, mark: str) -> DataFrame:
        tagged = df.join(buckets, reject_by).withColumn(
            "__bucket", F.pmod(F.xxhash64(*(bucket_by or [F.col(k) for k in rest])), F.col("__buckets"))
        )
        return tagged.drop("__buckets").repartition(*reject_by, "__bucket").withColumn(mark, F.lit(True))

    # Sorting compares the first key first, and within a task the group hardly differs.
    joined = bucketed(left, "__in_left").join(bucketed(right, "__in_right"), [*rest, *reject_by, "__bucket"], how)
    return _mark(joined, keys, marker, shared)


def _mark(joined: DataFrame, keys: Sequence[str], marker: str, shared: Sequence[str] = ()) -> DataFrame:
    lmark, rmark = "__in_left", "__in_right"
    status = (
        f"CASE WHEN {lmark} AND {rmark} THEN '{MATCHED}' WHEN {lmark} THEN '{ROSTER_ONLY}' "
        f"ELSE '{MODULE_ONLY}' END AS `{marker}`"
    )
    hidden = {lmark, rmark, "__bucket", *[f"__right_{c}" for c in shared]}
    rest = [
        f"CASE WHEN {lmark} THEN `{c}` ELSE `__right_{c}` END AS `{c}`" if c in shared else f"`{c}`"
        for c in joined.columns
        if c not in keys and c not in hidden
    ]
    return joined.selectExpr(*[f"`{k}`" for k in keys], status, *rest)


def person_base(roster: DataFrame, employment: DataFrame, summary: DataFrame | None = None, **buckets) -> DataFrame:
    """Merged base: one row per person key found in the harmonized roster or module.

    Both ``collected_at`` columns are kept apart as ``roster_collected_at`` and
    ``module_collected_at``.  Country-waves with a repeated key are absent.
    ``buckets`` sets how :func:`merge_one_to_one` divides the rows among tasks.
    """
    r = roster.withColumnRenamed("collected_at", "roster_collected_at")
    e = employment.withColumnRenamed("collected_at", "module_collected_at")
    merged = merge_one_to_one(r, e, PERSON_KEYS, "full", summary=summary, **buckets)
    order = [f"`{c}`" for c in merged.columns if c not in ("roster_collected_at", "module_collected_at")]
    return merged.selectExpr(*order, "roster_collected_at", "module_collected_at")


def merge_report(roster: DataFrame, employment: DataFrame, keys: Sequence[str] = PERSON_KEYS, by: Sequence[str] = DELIVERY_KEYS) -> DataFrame:
    """Matched and unmatched distinct keys per country-wave; repeated keys count once.

    Both sides are reduced to distinct keys first (map-side combine), and the
    join reuses the hash partitioning that ``distinct`` already produced.
    """
    left = roster.select(*keys).distinct().withColumn("__l", F.lit(True))
    right = employment.select(*keys).distinct().withColumn("__r", F.lit(True))
    status = (
        F.when(F.col("__l") & F.col("__r"), F.lit(MATCHED))
        .when(F.col("__l"), F.lit(ROSTER_ONLY))
        .otherwise(F.lit(MODULE_ONLY))
    )
    return (
        left.join(right, list(keys), "full")
        .groupBy(*by, status.alias("merge_status"))
        .agg(F.count(F.lit(1)).cast("long").alias("persons"))
    )


def duplicate_key_report(roster: DataFrame, employment: DataFrame, keys: Sequence[str] = PERSON_KEYS) -> DataFrame:
    """Surplus rows and repeated keys per source and country-wave."""
    parts = [
        duplicate_key_summary(df.select(*keys), keys).withColumn("source", F.lit(name))
        for name, df in (("roster", roster), ("employment", employment))
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("source", *DELIVERY_KEYS, "surplus", "keys_repeated")


# Reference SQL (DuckDB) -------------------------------------------------------------
# The same results stated in plain SQL over the raw tables, used to test the
# Spark plans.  ``PERSONS_SQL`` is a WITH clause defining ``persons``, the
# merged base of accepted country-waves.

MODULE_DOUBLES = ("weightemploy", "AP10C", "AP13B", "AS9C_AS1", "AS10B_AS1")
MODULE_SQL_COLUMNS = (
    "m3E, weightemploy, sitac, SE11, AP3, AP2_Niv1, AP10C, AP10B, AP18A_H, AP18A_M, AP18B_H, AP18B_M, "
    "AP11A, R3, AP13A, AP13B, AP13C, AP6A, AP6D, AP6E, AP16_21A, AP16_22A, AP16_23A, AS1A, AS1B1, "
    "AS4_AS1, AS5_AS1, AS3S1_OLD, AS9B_AS1, AS9C_AS1, AS10A_AS1, AS10B_AS1, AS10C_AS1, "
    "AS7B_AS1_A1, AS7B_AS1_B1, AS7B_AS1_C1"
)
ROSTER_SQL_COLUMNS = (
    "hhsize, hhweight, Region, departement, milieu_etendu, MILIEU, M2, M3, M4, M25, M13, M15, M16a, M20a, M19a"
)


def _module_select() -> str:
    cols = []
    for c in MODULE_SQL_COLUMNS.split(", "):
        cols.append(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in MODULE_DOUBLES else c)
    return ", ".join(cols)


PERSONS_SQL = f"""
WITH r AS (
  SELECT country, wave, hh1, hh2, M1 AS m1, {ROSTER_SQL_COLUMNS},
         collected_at AS roster_collected_at, TRUE AS in_r
  FROM roster),
e AS (
  SELECT country, wave, hh1, hh2, m1, {_module_select()},
         collected_at AS module_collected_at, TRUE AS in_e
  FROM employment),
bad AS (
  SELECT DISTINCT country, wave FROM (
    SELECT country, wave FROM r GROUP BY country, wave, hh1, hh2, m1 HAVING count(*) > 1
    UNION ALL
    SELECT country, wave FROM e GROUP BY country, wave, hh1, hh2, m1 HAVING count(*) > 1) x),
rr AS (SELECT * FROM r WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.country = r.country AND bad.wave = r.wave)),
ee AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.country = e.country AND bad.wave = e.wave)),
persons AS (
  SELECT country, wave, hh1, hh2, m1,
         CASE WHEN in_r AND in_e THEN 'both' WHEN in_r THEN 'left_only' ELSE 'right_only' END AS merge_status,
         {ROSTER_SQL_COLUMNS}, {MODULE_SQL_COLUMNS}, roster_collected_at, module_collected_at
  FROM rr FULL OUTER JOIN ee USING (country, wave, hh1, hh2, m1))
"""

MERGE_ROSTER_MODULE_SQL = PERSONS_SQL + "SELECT * FROM persons"

MERGE_REPORT_SQL = """
WITH rk AS (SELECT DISTINCT country, wave, hh1, hh2, M1 AS m1 FROM roster),
ek AS (SELECT DISTINCT country, wave, hh1, hh2, m1 FROM employment),
j AS (
  SELECT country, wave,
         CASE WHEN rk.hh1 IS NOT NULL AND ek.hh1 IS NOT NULL THEN 'both'
              WHEN rk.hh1 IS NOT NULL THEN 'left_only' ELSE 'right_only' END AS merge_status
  FROM rk FULL OUTER JOIN ek USING (country, wave, hh1, hh2, m1))
SELECT country, wave, merge_status, CAST(count(*) AS BIGINT) AS persons FROM j GROUP BY ALL
"""

REJECTED_KEYS_SQL = """
SELECT 'roster' AS source, country, wave, hh1, hh2, M1 AS m1, CAST(count(*) AS BIGINT) AS rows
FROM roster GROUP BY country, wave, hh1, hh2, M1 HAVING count(*) > 1
UNION ALL
SELECT 'employment' AS source, country, wave, hh1, hh2, m1, CAST(count(*) AS BIGINT) AS rows
FROM employment GROUP BY country, wave, hh1, hh2, m1 HAVING count(*) > 1
"""

DUPLICATE_KEYS_SQL = """
WITH k AS (
  SELECT 'roster' AS source, country, wave, count(*) AS n FROM roster GROUP BY country, wave, hh1, hh2, M1
  UNION ALL
  SELECT 'employment' AS source, country, wave, count(*) AS n FROM employment GROUP BY country, wave, hh1, hh2, m1)
SELECT source, country, wave, CAST(sum(n - 1) AS BIGINT) AS surplus,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS keys_repeated
FROM k GROUP BY ALL
"""
