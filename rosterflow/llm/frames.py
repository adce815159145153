"""Small helpers shared by the text operators: chunked Arrow maps, shared storage, size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.llm.words import CHUNK_BYTES, chunks
from rosterflow.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_texts(
    df: DataFrame,
    fn: Callable[[pa.RecordBatch, pa.Array], dict],
    schema: str,
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``fn(rows, texts)`` to slices of whole texts of about ``chunk_bytes`` bytes.

    ``fn`` returns one array per column of ``schema``.  Only one slice is
    worked on at a time, so memory follows the slice, not the partition.
    """
    names = StructType.fromDDL(schema).fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(batch.schema.get_field_index(text)), chunk_bytes):
                out = fn(batch.slice(at, len(texts)), texts)
                yield pa.RecordBatch.from_arrays([pa.array(out[name]) for name in names], names)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and a task
    that runs again reads the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete what a query has shuffled as soon as that query is done."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def in_fold(key: str, folds: int, fold: int):
    """Whether crc32 of the key, written as text, leaves ``fold`` when divided by ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold


def filter_texts(df: DataFrame, keep: Callable[[pa.Array], pa.Array], text: str = "text") -> DataFrame:
    """The rows of ``df``, all columns as they are, for whose texts ``keep`` is true."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in chunks(batch.column(batch.schema.get_field_index(text))):
                yield batch.slice(at, len(texts)).filter(pa.array(keep(texts)))

    return df.mapInArrow(run, df.schema)


def sample_labels(labels: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` labelled documents of each label 0 and 1, spread evenly by a hash of the id.

    Returns ``doc_id``, ``label`` and ``weight``, the labelled documents that
    each one stands for.  Repeated ids count once; null labels are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    sides = []
    for value in (0, 1):
        side = known.where(F.col("label") == value)
        total = side.count()
        if total:
            sides.append(
                side.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).withColumn("weight", F.lit(total / min(total, most)))
            )
    if not sides:
        return known.withColumn("weight", F.lit(1.0)).limit(0)
    return sides[0] if len(sides) == 1 else sides[0].unionByName(sides[1])
