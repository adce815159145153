"""The whole job, its restart law and partition-wise redelivery."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rosterflow.plans import pipeline
from rosterflow.operators import merge as M
from rosterflow.session import merged_in_place
from rosterflow.sources.tables import harmonize_roster, load_employment, load_roster

from .helpers import canonical_rows, employment_frame, roster_frame


def _manifest(df):
    return {(r["country"], r["wave"], r["output"]): (r["status"], r["rows"]) for r in df.collect()}


def _inputs(spark, data_dir):
    return pipeline._inputs(spark, data_dir)


def _files(root):
    return {
        os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
        for d, _, names in os.walk(root)
        for f in names
        if f.endswith(".parquet")
    }


def test_restart_after_a_stop_equals_one_uninterrupted_run(spark, small_dir, scratch):
    inputs = _inputs(spark, small_dir)
    whole = _manifest(pipeline.survey_run(spark, *inputs, f"{scratch}/whole"))
    resumed_dir = f"{scratch}/resumed"
    pipeline.survey_run(spark, *inputs, resumed_dir, outputs=["persons", "main_job_qc"])
    before = _files(f"{resumed_dir}/persons")
    resumed = _manifest(pipeline.survey_run(spark, *inputs, resumed_dir))
    assert resumed == whole
    assert _files(f"{resumed_dir}/persons") == before  # finished output untouched
    a = spark.read.parquet(f"{scratch}/whole/households").exceptAll(spark.read.parquet(f"{resumed_dir}/households"))
    assert a.count() == 0


def _stored(spark, store):
    return {
        (r["country"], r["wave"]): (r["persons"], r["households"], r["latest_collected_at"])
        for r in pipeline.stored_deliveries(spark, store).collect()
    }


def test_redelivery_replaces_only_its_partitions_whatever_the_order(spark, small_dir, scratch):
    roster = spark.read.parquet(f"{small_dir}/roster.parquet")
    module = spark.read.parquet(f"{small_dir}/employment.parquet")
    early = F.col("wave") <= 2019
    # A corrupted first delivery of the early waves (every person dropped from the
    # module), later replaced by the real one.
    first = [(roster.where(early), module.where(F.lit(False))), (roster.where(~early), module.where(~early)), (roster.where(early), module.where(early))]
    second = [(roster, module)]
    results = []
    for i, batches in enumerate((first, second)):
        store = f"{scratch}/store{i}"
        for r, e in batches:
            pipeline.apply_delivery(spark, r, e, store)
        results.append(_stored(spark, store))
    assert results[0] == results[1]
    persons = spark.read.parquet(f"{scratch}/store0/persons")
    stored_keys = {(r["country"], r["wave"]) for r in persons.select("country", "wave").distinct().collect()}
    assert set(results[0]) <= stored_keys


def test_a_run_with_more_deliveries_adds_only_what_is_new(spark, small_dir, scratch):
    roster, module, *rest = _inputs(spark, small_dir)
    first = F.col("wave") == 2017
    grown, whole = f"{scratch}/grown", f"{scratch}/whole"
    pipeline.survey_run(spark, roster.where(first), module.where(first), *rest, grown)
    before = _files(f"{grown}/persons")
    assert before
    assert _manifest(pipeline.survey_run(spark, roster, module, *rest, grown)) == _manifest(pipeline.survey_run(spark, roster, module, *rest, whole))
    assert before.items() <= _files(f"{grown}/persons").items()
    for name in ("persons", "households"):
        a, b = (spark.read.parquet(f"{d}/{name}") for d in (grown, whole))
        assert a.count() == b.count() and a.exceptAll(b.select(a.columns)).count() == 0
    for name in pipeline.REPORT_OUTPUTS:
        a, b = (_reports(spark, d, name) for d in (grown, whole))
        keys = [c for c in ("country", "wave", "controle", "indicateur", "nombre") if c in a.columns]
        assert canonical_rows(a.select(keys).toPandas()) == canonical_rows(b.select(keys).toPandas())
        made = spark.read.parquet(f"{grown}/_staging/reports/{name}")
        assert made.groupBy("country", "wave").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0


def test_a_corrected_delivery_without_heads_leaves_no_households(spark, small_dir, scratch):
    # Made-up deliveries of one household.
    *_, published, labels = _inputs(spark, small_dir)
    rows = [{"country": c, "wave": 2019, "hh1": 1, "hh2": 1, "M1": k, "M2": k} for c in ("07", "08") for k in (1, 2)]
    for some in (rows, rows[1:]):
        pipeline.survey_run(spark, roster_frame(spark, some), employment_frame(spark, []), published, labels, scratch)
    homes = spark.read.schema("country string").parquet(f"{scratch}/households")
    assert [r.country for r in homes.collect()] == ["08"]
    assert {r.country for r in _reports(spark, scratch, "household_estimates").collect()} == {"08"}


def test_a_redelivery_without_heads_or_with_repeated_keys_leaves_nothing_behind(spark, scratch):
    # Made-up deliveries of one household.
    rows = [{"country": "07", "wave": 2019, "hh1": 1, "hh2": 1, "M1": k, "M2": k} for k in (1, 2)]
    module = employment_frame(spark, [])

    def tables():
        return [pipeline.stored_table(spark, scratch, name).count() for name in ("persons", "households")]

    pipeline.apply_delivery(spark, roster_frame(spark, rows), module, scratch)
    assert tables() == [2, 1]
    pipeline.apply_delivery(spark, roster_frame(spark, rows[1:]), module, scratch)
    assert tables() == [1, 0]
    assert _stored(spark, scratch)["07", 2019][:2] == (1, 0)
    pipeline.apply_delivery(spark, roster_frame(spark, rows + rows), module, scratch)
    assert tables() == [0, 0] and _stored(spark, scratch) == {}


def _reports(spark, out, name):
    return spark.read.option("header", True).csv(f"{out}/reports/{name}")


def test_a_later_run_drops_what_is_now_rejected_and_shows_new_figures_and_labels(spark, small_dir, scratch):
    roster, module, published, labels = _inputs(spark, small_dir)
    out = f"{scratch}/run"
    pipeline.survey_run(spark, roster, module, published, labels, out)
    gone = spark.read.parquet(f"{out}/persons").select("country", "wave").first()
    is_gone = (F.col("country") == gone.country) & (F.col("wave") == gone.wave)
    raised = published.withColumn("published_value", F.lit(77.5))
    renamed = labels.withColumn("value_labels", F.transform("value_labels", lambda x: x.withField("label", F.concat(F.lit("new "), x["label"]))))
    manifest = _manifest(pipeline.survey_run(spark, roster.unionByName(roster.where(is_gone).limit(5)), module, raised, renamed, out))
    assert {status for (c, w, _), (status, _) in manifest.items() if (c, w) == (gone.country, gone.wave)} == {"rejected"}
    for name in pipeline.TABLE_OUTPUTS:
        stored = spark.read.parquet(f"{out}/{name}")
        assert stored.where(is_gone).count() == 0 and stored.count() > 0
    for name in [*pipeline.REPORT_OUTPUTS, "codebook"]:
        rows = _reports(spark, out, name)
        assert rows.where(is_gone).count() == 0 and rows.count() > 0
    figures = _reports(spark, out, "labour_estimates").where("reference_value is not null").select("reference_value").distinct().collect()
    assert [float(r[0]) for r in figures] == [77.5]
    assert _reports(spark, out, "codebook").where("libelle_modalite like 'new %'").count() > 0


def test_an_unchanged_run_writes_nothing(spark, small_dir, scratch):
    pipeline.survey_run(spark, *_inputs(spark, small_dir), scratch)
    before = _files(scratch)
    pipeline.survey_run(spark, *_inputs(spark, small_dir), scratch)
    assert _files(scratch) == before


def test_jobs_generate_methods_that_the_jvm_compiles(spark):
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, 65535)
    try:
        assert pipeline._compiled(lambda session: session.conf.get(name))(spark) == "8000"
        assert spark.conf.get(name) == "65535"
    finally:
        spark.conf.set(name, before)


def test_a_job_writes_partitions_without_sorting(spark, scratch):
    insert = "explain insert overwrite written_people select id, id % 3 from range(9)"
    spark.sql(f"create table written_people (m1 long, wave long) using parquet partitioned by (wave) location '{scratch}/people'")
    try:
        assert "Sort" in spark.sql(insert).first()[0]
        plan = pipeline._unsorted(lambda session: session.sql(insert).first()[0])(spark)
    finally:
        spark.sql("drop table written_people")
    assert "WriteFiles" in plan and "Sort" not in plan


@pytest.fixture
def many_tasks(spark, monkeypatch):
    """A merge that is stored deals even small deliveries to several tasks."""
    monkeypatch.setattr(pipeline, "ROWS_PER_BUCKET", 5)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_a_stored_merge_deals_a_delivery_to_several_tasks_by_household(spark, odd_dir, many_tasks):
    crowd = [{"country": "C98", "wave": 2019, "hh1": 1, "hh2": 1, "M1": i} for i in range(1000)]
    families = [{"country": "C99", "wave": 2019, "hh1": i, "hh2": 1, "M1": m} for i in range(20) for m in range(1, 4)]
    roster = load_roster(spark, odd_dir).unionByName(harmonize_roster(roster_frame(spark, crowd + families)))
    module = load_employment(spark, odd_dir)
    with merged_in_place(spark):
        merged = pipeline._stored_merge(roster, module, M.delivery_summary(roster, module))
        rows = merged.withColumn("task", F.spark_partition_id()).toPandas()
    assert canonical_rows(rows.drop(columns="task")) == canonical_rows(M.person_base(roster, module).toPandas())
    assert rows[rows.country == "C98"].task.nunique() > 1
    assert rows[rows.country == "C99"].task.nunique() > 1
    assert set(rows[rows.country != "C98"].groupby(["country", "wave", "hh1", "hh2"]).task.nunique()) == {1}


def test_a_large_delivery_is_stored_by_several_tasks(spark, scratch, many_tasks):
    people = [{"country": "C99", "wave": 2019, "hh1": i, "hh2": 1, "M1": m, "M2": m} for i in range(20) for m in range(1, 4)]
    pipeline.apply_delivery(spark, roster_frame(spark, people), employment_frame(spark, []), scratch)
    assert len([f for f in _files(f"{scratch}/_merged") if f.endswith(".parquet")]) > 1
    assert [(r.persons, r.households) for r in pipeline.stored_deliveries(spark, scratch).collect()] == [(60, 20)]


def test_the_merged_base_has_one_file_for_each_delivery_whatever_the_session(spark, small_dir, scratch):
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "true", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        pipeline.survey_run(spark, *_inputs(spark, small_dir), scratch, outputs=["second_job_qc"])
        assert {name: spark.conf.get(name) for name in settings} == settings
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    folders = [os.path.dirname(f) for f in _files(f"{scratch}/_staging/base")]
    assert len(folders) == len(set(folders)) > 1
