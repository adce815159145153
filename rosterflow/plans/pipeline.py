"""The whole survey job, its restart, and partition-wise redelivery.

``survey_run`` turns raw roster and module tables into the consolidated
person and household tables (labelled, partitioned by country and wave),
the QC, estimate and codebook reports (UTF-8 CSV) and a manifest.

Plan shape.  Required columns are checked on the schemas before any job
runs.  The merged person base is computed once and written as a staging
table on shared storage (this cuts the lineage, so a lost executor never
re-runs the merge, and every output reads the same snapshot).  All outputs
then derive from that table.  Country-waves with a repeated person key are
rejected as a whole; they appear in the manifest with status ``rejected``
and are never written, while the others proceed.

Restart.  Every output is written by one Spark job whose commit protocol
keeps unfinished files invisible; after the job, a record names the
country-waves it holds, with a checksum of their input rows, of the
configuration, and of the labels or published figures that the output shows.  A
later run into the same folder, restarted or with new or corrected deliveries,
computes what the records lack and leaves the rest alone.  Reports keep the rows
of earlier runs, so a new delivery costs a report no second look at the others.
Tables that hold a country-wave which is now rejected are written anew without it.

Redelivery.  ``apply_delivery`` stores each batch under a version of its own
and then points the delivered country-waves at it.  The last delivery of a
country-wave therefore replaces the earlier one entirely, also where it has no
rows, and readers see either the old or the new one.
"""

from __future__ import annotations

import functools
import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, DELIVERY_KEYS, SurveyConfig
from ..operators import blocks as B
from ..operators import codebook as CB
from ..operators import estimates as E
from ..operators import households as H
from ..operators import merge as M
from ..operators import quality as Q
from ..operators.sizing import broadcast_if_small
from ..session import compiled_methods, merged_in_place, work_dir, written_unsorted
from ..sources import labels as L
from ..sources.files import balanced, export_dta, land_table, write_labelled, write_partitioned, write_report
from ..sources.tables import harmonize_employment, harmonize_roster, table_path

C = F.col

TABLE_OUTPUTS = ["persons", "households"]
REPORT_OUTPUTS = [
    "demography_qc",
    "main_job_qc",
    "second_job_qc",
    "household_qc",
    "consolidated_person_qc",
    "consolidated_household_qc",
    "demography_estimates",
    "labour_estimates",
    "second_job_estimates",
    "household_estimates",
    "consolidated_estimates",
]
OUTPUTS = TABLE_OUTPUTS + REPORT_OUTPUTS
MANIFEST_SCHEMA = "country string, wave int, output string, status string, rows bigint"

#: Rows of both sources that stay together in a merge whose result is stored.  Spark deals these buckets to
#: its tasks by hash, and a task sorts all it gets at once: small ones spread evenly, large ones meet by chance.
ROWS_PER_BUCKET = 100_000


def _stored_merge(roster: DataFrame, employment: DataFrame, summary: DataFrame) -> DataFrame:
    """The merged base for a write: tasks of about equal size, which hold whole households for later sums over these.

    Only members far apart in the order of persons are parted, so that no household is too large for a task.
    """
    household = [C("hh1"), C("hh2"), F.floor(C("m1") / 100)]
    return M.person_base(roster, employment, summary, rows_per_bucket=ROWS_PER_BUCKET, bucket_by=household)


def _within(*settings: Callable) -> Callable:
    """A decorator for jobs, whose first argument is the session: they run with these settings, which then are as before."""

    def decorate(job: Callable) -> Callable:
        @functools.wraps(job)
        def run(spark: SparkSession, *args, **kwargs):
            with ExitStack() as changed:
                for setting in settings:
                    changed.enter_context(setting(spark))
                return job(spark, *args, **kwargs)

        return run

    return decorate


#: A job whose generated code the JVM compiles and whose merge shuffles once.
_compiled = _within(compiled_methods, merged_in_place)
#: A job whose tasks write to several partitions of a table without sorting their rows first.
_unsorted = _within(written_unsorted)


def _record(spark: SparkSession, out_dir: str, name: str):
    """The record of one output, on whatever filesystem ``out_dir`` lives (local, HDFS, object store)."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{out_dir}/_done/{name}")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _held(spark: SparkSession, out_dir: str, name: str) -> dict[str, str]:
    """Country-waves that an output holds, each with the checksum of what it was made from."""
    fs, path = _record(spark, out_dir, name)
    if not fs.exists(path):
        return {}
    return json.loads("".join(r.value for r in spark.read.text(path.toString()).collect()))


def _record_held(spark: SparkSession, out_dir: str, name: str, held: dict[str, str]) -> None:
    """Record what an output holds; only called after its write has committed."""
    fs, path = _record(spark, out_dir, name)
    stream = fs.create(path, True)
    stream.write(bytearray(json.dumps(held, sort_keys=True).encode()))
    stream.close()


REJECTED = "rejected"


def _checksums(r: DataFrame, e: DataFrame, summary: DataFrame, cfg: SurveyConfig) -> dict[str, str]:
    """A checksum of the rows and rules of every country-wave, or ``rejected``; one entry per country-wave."""
    by = list(DELIVERY_KEYS)
    hashed = r.select(*by, F.xxhash64(F.lit(0), *r.columns).alias("h")).unionByName(e.select(*by, F.xxhash64(F.lit(1), *e.columns).alias("h")))
    # The halves of the hashes are added up apart: their sums fit a long, and decimals take much longer.
    halves = {"high": F.shiftright("h", 32), "low": C("h").bitwiseAND(F.lit(0xFFFFFFFF))}
    sums = hashed.groupBy(*by).agg(F.count("*").alias("n"), *[F.sum(half).alias(name) for name, half in halves.items()])
    rules = hashlib.sha1(repr(cfg).encode()).hexdigest()[:12]
    return {
        f"{x.country}|{x.wave}": REJECTED if x.repeated else f"{x.n}:{(x.high << 32) + x.low}:{rules}"
        for x in sums.join(summary.select(*by, "repeated"), by).collect()
    }


def _table_checksum(table: DataFrame) -> str:
    """A checksum of a small table's rows in any order."""
    return "{}:{}".format(*table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())


def _deliveries(spark: SparkSession, names, parts: dict[str, str] | None = None) -> DataFrame:
    """Country-waves as a table, with the part that holds each one's rows if given: as few rows as there are deliveries."""
    rows = [(country, int(wave), parts and parts[f"{country}|{wave}"]) for country, _, wave in (n.rpartition("|") for n in sorted(names))]
    table = spark.createDataFrame(rows, "country string, wave int, part string")
    return F.broadcast(table if parts else table.drop("part"))


def report_builders(published: DataFrame, cfg: SurveyConfig = DEFAULT_CONFIG) -> dict:
    return {
        "demography_qc": lambda p: Q.demography_qc(p, cfg),
        "main_job_qc": lambda p: Q.main_job_qc(p, cfg),
        "second_job_qc": lambda p: Q.second_job_qc(p, cfg),
        "household_qc": lambda p: Q.household_qc(p, cfg),
        "consolidated_person_qc": Q.consolidated_person_qc,
        "consolidated_household_qc": Q.consolidated_household_qc,
        "demography_estimates": lambda p: E.demography_estimates(p, cfg),
        "labour_estimates": lambda p: E.labour_estimates(p, published, cfg),
        "second_job_estimates": lambda p: E.second_job_estimates(p, cfg),
        "household_estimates": lambda p: E.household_estimates(p, cfg),
        "consolidated_estimates": lambda p: E.consolidated_estimates(p, cfg),
    }


@_compiled
@_unsorted
def survey_run(
    spark: SparkSession,
    roster: DataFrame,
    employment: DataFrame,
    published: DataFrame,
    value_labels: DataFrame,
    out_dir: str,
    cfg: SurveyConfig = DEFAULT_CONFIG,
    outputs: Sequence[str] | None = None,
    parallel_outputs: int = 4,
) -> DataFrame:
    """Run (or resume) the whole job into ``out_dir`` and return the manifest.

    ``outputs`` restricts the run to some outputs (the others are left as
    they are); by default every output is produced.  ``parallel_outputs``
    outputs are written at the same time.
    """
    wanted = list(outputs or OUTPUTS)
    # 1. Header checks: raise before any data is read.
    r = harmonize_roster(roster, cfg)
    e = harmonize_employment(employment, cfg)
    # 2. One row per country-wave: its size and whether a person key repeats.
    #    The merge reuses it instead of counting the keys again.
    summary = broadcast_if_small(M.delivery_summary(r, e))
    rejected = summary.where(C("repeated")).select(*DELIVERY_KEYS)
    deliveries = summary.select(*DELIVERY_KEYS)
    given = _checksums(r, e, summary, cfg)

    def missing(name: str, current: dict[str, str]) -> tuple[dict[str, str], list[str]]:
        held = _held(spark, out_dir, name)
        return held, [d for d, mark in current.items() if held.get(d) != mark]

    # 3. The merged base, written once for each new or changed country-wave.
    base_path = f"{out_dir}/_staging/base"
    held, new = missing("base", given)
    merged = _stored_merge(r, e, summary.join(_deliveries(spark, new), list(DELIVERY_KEYS), "left_semi"))
    if new:
        write_partitioned(merged, base_path)
        held = held | given
        _record_held(spark, out_dir, "base", held)
    accepted = {d: mark for d, mark in held.items() if mark != REJECTED}
    stored = spark.read.schema(merged.schema).parquet(base_path)
    base = stored.join(_deliveries(spark, accepted), list(DELIVERY_KEYS), "left_semi")
    source_labels = L.collect_source_labels(value_labels)
    builders = report_builders(published, cfg)
    shown = {name: _table_checksum(value_labels) for name in (*TABLE_OUTPUTS, "codebook")} | {"labour_estimates": _table_checksum(published)}

    def current(name: str) -> dict[str, str]:
        return {d: f"{mark}:{shown.get(name, '')}" for d, mark in accepted.items()}

    def only(names) -> DataFrame:
        return stored.join(_deliveries(spark, names), list(DELIVERY_KEYS), "left_semi")

    def produce_table(name: str, build) -> None:
        """Write the partitions that a table lacks, or all of it when one has to go."""
        held, lacking = missing(name, current(name))
        gone = held.keys() - accepted.keys()
        if held and not lacking and not gone:
            return
        table = build(only(lacking))
        changed = held.keys() & set(lacking)
        if changed and not gone:  # a corrected delivery may have no rows left, as one without household heads
            gone = changed - {f"{x.country}|{x.wave}" for x in table.select(*DELIVERY_KEYS).distinct().collect()}
        write_labelled(build(base) if gone else table, f"{out_dir}/{name}", source_labels, whole=bool(gone))
        _record_held(spark, out_dir, name, current(name))

    def produce_report(name: str, build, source=only) -> None:
        """Compute a report's rows for the country-waves that it lacks, and write it from these and its earlier rows."""
        held = {d: tuple(mark.split("@")) for d, mark in _held(spark, out_dir, name).items()}
        part = uuid.uuid4().hex
        parts = {d: (mark, held[d][1] if held.get(d, ("",))[0] == mark and len(held[d]) == 2 else part) for d, mark in current(name).items()}
        if held and parts == held:
            return
        rows = build(source([d for d, (_, where) in parts.items() if where == part]))
        path = f"{out_dir}/_staging/reports/{name}"
        rows.write.parquet(f"{path}/part={part}")
        in_force = _deliveries(spark, parts, {d: where for d, (_, where) in parts.items()})
        known = spark.read.schema(T.StructType([*rows.schema, in_force.schema["part"]])).parquet(path)
        write_report(known.join(in_force, [*DELIVERY_KEYS, "part"], "left_semi").select(*rows.columns), f"{out_dir}/reports/{name}")
        _record_held(spark, out_dir, name, {d: "@".join(x) for d, x in parts.items()})

    def persons_of(names) -> DataFrame:
        table = spark.read.schema(B.consolidate_persons(stored, cfg).schema).parquet(f"{out_dir}/persons")
        return table.join(_deliveries(spark, names), list(DELIVERY_KEYS), "left_semi")

    def produce_persons() -> None:
        """The person table, then its codebook, which reads the table instead of deriving every variable again."""
        produce_table("persons", lambda rows: B.consolidate_persons(rows, cfg))
        produce_report("codebook", lambda persons: CB.person_codebook(persons, source_labels), persons_of)

    # 4-5. Tables, reports and codebook: independent committed writes, submitted
    # together so their jobs share the cluster instead of queueing one by one.
    with ThreadPoolExecutor(max_workers=max(1, parallel_outputs)) as pool:
        tasks = [pool.submit(produce_persons)] if "persons" in wanted else []
        if "households" in wanted:
            tasks.append(pool.submit(produce_table, "households", lambda rows: balanced(H.consolidate_households(rows, cfg))))
        tasks += [pool.submit(produce_report, name, build) for name, build in builders.items() if name in wanted]
        for t in tasks:
            t.result()
    return run_manifest(spark, out_dir, deliveries, rejected, wanted)


def _report_schema(name: str) -> str:
    if name.endswith("_qc"):
        return "country string, wave int, controle string, nombre bigint, detail string"
    if name == "labour_estimates":
        return "country string, wave int, indicateur string, valeur double, reference_value double"
    return "country string, wave int, indicateur string, valeur double"


def run_manifest(spark: SparkSession, out_dir: str, deliveries: DataFrame, rejected: DataFrame, outputs: Sequence[str] = OUTPUTS) -> DataFrame:
    """One row per country-wave and output: status and the row count written for it."""
    counted = []
    for name in outputs:
        if not _held(spark, out_dir, name):
            continue
        if name in TABLE_OUTPUTS:
            df = spark.read.parquet(f"{out_dir}/{name}")
        else:
            df = spark.read.schema(_report_schema(name)).option("header", True).csv(f"{out_dir}/reports/{name}")
        counted.append(df.groupBy(*DELIVERY_KEYS).agg(F.count(F.lit(1)).alias("rows")).withColumn("output", F.lit(name)))
    grid = deliveries.select(*DELIVERY_KEYS, F.explode(F.array(*[F.lit(o) for o in outputs])).alias("output"))
    flagged = grid.join(rejected.withColumn("_rejected", F.lit(True)), list(DELIVERY_KEYS), "left")
    if counted:
        rows = counted[0]
        for c in counted[1:]:
            rows = rows.unionByName(c)
        flagged = flagged.join(rows, [*DELIVERY_KEYS, "output"], "left")
    else:
        flagged = flagged.withColumn("rows", F.lit(None).cast("long"))
    return flagged.select(
        *DELIVERY_KEYS,
        "output",
        F.when(C("_rejected"), F.lit("rejected")).otherwise(F.lit("written")).alias("status"),
        F.when(C("_rejected"), F.lit(0)).otherwise(F.coalesce(C("rows"), F.lit(0))).cast("long").alias("rows"),
    )


# Jobs over a folder of tables -----------------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str):
    names = ("roster", "employment", "published_figures", "value_labels")
    return tuple(spark.read.parquet(table_path(data_dir, n)) for n in names)


def survey_run_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole job over the folder's tables, into a new folder under the shared checkpoint root."""
    out_dir = out_dir or work_dir(spark, "survey-run")
    return survey_run(spark, *_inputs(spark, data_dir), out_dir)


def ingest_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_table(spark, table_path(data_dir, "roster"), f"{work_dir(spark, 'landed')}/roster", "roster")


def ingest_employment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return land_table(spark, table_path(data_dir, "employment"), f"{work_dir(spark, 'landed')}/employment", "employment")


@_compiled
def write_labelled_tables(spark: SparkSession, roster: DataFrame, employment: DataFrame, value_labels: DataFrame, out_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Overwrite the person and household tables with column and value labels; return a label listing.

    The listing has one row per table, column and value label, read back
    from the written files' schemas, so it shows what a reader will find.
    """
    r, e = harmonize_roster(roster, cfg), harmonize_employment(employment, cfg)
    merged = M.person_base(r, e)
    write_partitioned(merged, f"{out_dir}/_staging/base")  # merged once for both tables
    base = spark.read.schema(merged.schema).parquet(f"{out_dir}/_staging/base")
    source_labels = L.collect_source_labels(value_labels)
    write_labelled(B.consolidate_persons(base, cfg), f"{out_dir}/persons", source_labels)
    write_labelled(balanced(H.consolidate_households(base, cfg)), f"{out_dir}/households", source_labels)
    listings = []
    for table in ("persons", "households"):
        written = spark.read.parquet(f"{out_dir}/{table}")
        fields = []
        for f in written.schema.fields:
            meta = f.metadata or {}
            vl = meta.get("value_labels") or {}
            entries = [F.struct(F.lit(int(k)).alias("code"), F.lit(v).alias("value_label")) for k, v in sorted(vl.items(), key=lambda kv: int(kv[0]))]
            fields.append(
                F.struct(
                    F.lit(f.name).alias("column"),
                    F.lit(meta.get("label")).cast("string").alias("column_label"),
                    (F.array(*entries) if entries else F.array().cast("array<struct<code:int,value_label:string>>")).alias("value_labels"),
                )
            )
        rows = written.groupBy(*DELIVERY_KEYS).agg(F.count(F.lit(1)).alias("rows"))
        listings.append(
            rows.select(F.lit(table).alias("table"), *DELIVERY_KEYS, "rows", F.explode(F.array(*fields)).alias("f"))
            .select("table", *DELIVERY_KEYS, "rows", "f.column", "f.column_label", F.explode_outer("f.value_labels").alias("vl"))
            .select("table", *DELIVERY_KEYS, "rows", "column", "column_label", C("vl.code").alias("code"), C("vl.value_label").alias("value_label"))
        )
    return listings[0].unionByName(listings[1])


def write_labelled_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    roster, employment, _, value_labels = _inputs(spark, data_dir)
    return write_labelled_tables(spark, roster, employment, value_labels, work_dir(spark, "labelled"))


def export_stata_shards(spark: SparkSession, roster: DataFrame, employment: DataFrame, value_labels: DataFrame, out_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG, clusters_per_file: int | None = None) -> DataFrame:
    """Consolidated person table as labelled Stata files, one per accepted country-wave.

    With ``clusters_per_file`` a country-wave has one file for each such range
    of survey clusters, named by ``part`` in the manifest.  Clusters have a
    bounded number of persons, so files then stay bounded at any size.
    """
    base = M.person_base(harmonize_roster(roster, cfg), harmonize_employment(employment, cfg))
    persons = B.consolidate_persons(base, cfg)
    source_labels = L.collect_source_labels(value_labels)
    vlabels = {c: L.value_labels_for(c, source_labels) for c in persons.columns}
    part = None if clusters_per_file is None else F.floor(C("id_grappe") / clusters_per_file)
    manifest = export_dta(persons, out_dir, ("country", "wave"), L.COLUMN_LABELS, vlabels, part)
    return manifest.select("country", "wave", *([] if part is None else ["part"]), "path", C("rows").cast("long"))


@_compiled
def export_stata_shards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    roster, employment, _, value_labels = _inputs(spark, data_dir)
    out = export_stata_shards(spark, roster, employment, value_labels, work_dir(spark, "stata"))
    return out.checkpoint(eager=True)


@_compiled
def export_stata_parts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stata files of at most 500 survey clusters each, for deliveries too large for one file."""
    roster, employment, _, value_labels = _inputs(spark, data_dir)
    out = export_stata_shards(spark, roster, employment, value_labels, work_dir(spark, "stata-parts"), clusters_per_file=500)
    return out.checkpoint(eager=True)


# Redelivery ----------------------------------------------------------------------------

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("persons", T.LongType()),
        T.StructField("households", T.LongType()),
        T.StructField("latest_collected_at", T.TimestampType()),
        T.StructField("version", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("wave", T.IntegerType()),
    ]
)


@_compiled
@_unsorted
def apply_delivery(spark: SparkSession, roster: DataFrame, employment: DataFrame, store_dir: str, cfg: SurveyConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store one batch of whole country-waves, replacing what was stored of them before.

    Each delivered country-wave gets a status row: ``stored`` with its
    person and household counts, or ``rejected`` when a person key repeats
    (its earlier data is then hidden from :func:`stored_deliveries`).
    """
    r, e = harmonize_roster(roster, cfg), harmonize_employment(employment, cfg)
    summary = broadcast_if_small(M.delivery_summary(r, e))
    rejected = summary.where(C("repeated")).select(*DELIVERY_KEYS)
    version = f"v{uuid.uuid4().hex}"
    merged = _stored_merge(r, e, summary)
    merged_path = f"{store_dir}/_merged/{version}"
    write_partitioned(merged, merged_path)
    base = spark.read.schema(merged.schema).parquet(merged_path)
    for name, table in (("persons", B.consolidate_persons(base, cfg)), ("households", balanced(H.consolidate_households(base, cfg)))):
        versioned = table.withColumn("version", F.lit(version))
        versioned.write.mode("append").partitionBy("version", *DELIVERY_KEYS).parquet(f"{store_dir}/{name}")
    latest = (
        r.select(*DELIVERY_KEYS, "collected_at")
        .unionByName(e.select(*DELIVERY_KEYS, "collected_at"))
        .groupBy(*DELIVERY_KEYS)
        .agg(F.max("collected_at").alias("latest_collected_at"))
    )
    person_counts = base.groupBy(*DELIVERY_KEYS).agg(F.count(F.lit(1)).alias("persons"))
    head_counts = base.where(C("M2") == 1).groupBy(*DELIVERY_KEYS).agg(F.count(F.lit(1)).alias("households"))
    status = (
        latest.join(rejected.withColumn("_rej", F.lit(True)), list(DELIVERY_KEYS), "left")
        .join(person_counts, list(DELIVERY_KEYS), "left")
        .join(head_counts, list(DELIVERY_KEYS), "left")
        .select(
            F.when(C("_rej"), F.lit("rejected")).otherwise(F.lit("stored")).alias("status"),
            F.when(C("_rej"), F.lit(None)).otherwise(F.coalesce(C("persons"), F.lit(0))).cast("long").alias("persons"),
            F.when(C("_rej"), F.lit(None)).otherwise(F.coalesce(C("households"), F.lit(0))).cast("long").alias("households"),
            "latest_collected_at",
            F.lit(version).alias("version"),
            *DELIVERY_KEYS,
        )
    )
    # Last, so that readers keep the earlier version until the new one is complete.
    write_partitioned(status, f"{store_dir}/deliveries")
    return status


def _in_force(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{store_dir}/deliveries").where(C("status") == "stored")


def stored_deliveries(spark: SparkSession, store_dir: str) -> DataFrame:
    """One row per stored country-wave: persons, households and latest upload time."""
    return _in_force(spark, store_dir).select(*DELIVERY_KEYS, "persons", "households", "latest_collected_at")


def stored_table(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """A stored table as of the last delivery of each country-wave, without those that were rejected."""
    current = _in_force(spark, store_dir).select("version", *DELIVERY_KEYS)
    return spark.read.parquet(f"{store_dir}/{name}").join(broadcast_if_small(current), ["version", *DELIVERY_KEYS], "left_semi").drop("version")
