"""Session settings and the shared working folder.

Jobs that write (landed tables, reports, streaming checkpoints) put their
files under the folder the cluster names in ``spark.checkpoint.dir``; it must
be on storage every executor can reach.  Only a local-mode session without
that setting falls back to a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# requireAllClusterKeysForCoPartition=false lets a join reuse a shuffle on a
# subset of its keys.  The person merge shuffles both sides once on (country,
# wave, bucket), a hash of the person key, and joins on the person key plus
# that bucket; with Spark's default the result is the same but the join adds
# a second exchange of both sides.
RECOMMENDED_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Exact quantiles checkpoint their sorted values; drop those files once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.codegen.hugeMethodLimit": "8000",  # see compiled_methods
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app: str = "rosterflow", shuffle_partitions: int = 8, **extra) -> SparkSession:
    """A session with adaptive execution, UTC timestamps and dynamic partition overwrite."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update({k: str(v) for k, v in extra.items()})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Keep the methods that Spark generates small enough for the JVM to compile.

    The JVM only interprets methods of over 8,000 bytes.  The person table's many
    rules make one of them, which then takes several times as long.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), 8000))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def merged_in_place(spark: SparkSession) -> Iterator[None]:
    """Let a merge join its sources where their one shuffle has put them, whatever the session's settings.

    Otherwise Spark shuffles both sides once more, by person.  Every task then
    holds persons of every country-wave, and a partitioned write makes as many
    files as there are tasks times country-waves.
    """
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


#: Partitions that a task writes at the same time; Spark reads about as many small files in one task.
FILES_AT_ONCE = 32


@contextmanager
def written_unsorted(spark: SparkSession) -> Iterator[None]:
    """Let a task write its rows straight to the partitions they belong to.

    Otherwise Spark first sorts them by partition, and a task holds all its
    rows unpacked until the last one is read.  Open files hold them encoded,
    in a fraction of that space.  A task with rows for more than
    ``FILES_AT_ONCE`` partitions sorts those of the others.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, max(int(before), FILES_AT_ONCE))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set only when absent in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="rosterflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run."""
    root = checkpoint_root(spark)
    path = f"{root}/rosterflow/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
