"""Order documents so that every stretch of the corpus has the target mix of sources.

Each source is cut into blocks of equal length.  As in proportionate-fair
scheduling, a source with weight ``w`` may place its ``j``-th block from slot
``(j - 1) / w`` on and has to by slot ``j / w``; each slot goes to the source
with the earliest deadline among those that may use it.  So after any number of
slots every source is less than one block away from its exact share.

Weights are rounded to whole blocks in a period, which makes the schedule of
one period serve for all.  A source that has no more blocks leaves its slots
empty, and the others go on in their own proportions.  Everything is column
expressions; no document is left out or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Columns that ``mix`` adds.
ADDED = ("mix_source", "mix_block", "mix_slot", "mix_offset")


def schedule(sources: DataFrame, period: int = 1000) -> DataFrame:
    """Slots of each source within a period, from ``source`` and its positive ``weight``.

    Returns ``source``, its number of blocks in a period (``quota``), the
    ``slots`` they take, and the ``period``, which rounding may lengthen a little.
    The table has one row per source.
    """
    quota = F.greatest(F.round(F.col("weight") * period / F.sum("weight").over(Window.partitionBy())), F.lit(1)).cast("int")
    together = sources.select("source", quota.alias("quota")).agg(F.array_sort(F.collect_list(F.struct("source", "quota"))).alias("s"))
    together = together.where("size(s) > 0").withColumn("period", F.expr("aggregate(s, 0, (n, x) -> n + x.quota)"))
    # done[i]: blocks that source i has placed.  Its next one may go from done / weight on and is due by (done + 1) / weight.
    earliest = """
        array_min(transform(s, (x, i) -> if(
            done.n[i] * bigint(period) div x.quota <= t,
            struct(bigint(ceil((done.n[i] + 1) * bigint(period) / x.quota)) as due, i as i),
            struct(bigint(9e15) as due, i as i)))).i"""
    placed = together.withColumn(
        "picked",
        F.expr(f"""
            aggregate(
                sequence(0, period - 1),
                struct(array_repeat(0, size(s)) as n, cast(array() as array<int>) as picked),
                (done, t) -> transform(array({earliest}), k -> struct(
                    transform(done.n, (n, i) -> if(i = k, n + 1, n)) as n, array_append(done.picked, k) as picked))[0]
            ).picked"""),
    )
    rows = F.expr("transform(s, (x, i) -> struct(x.source, x.quota, filter(sequence(0, period - 1), t -> picked[t] = i) as slots))")
    return placed.select(F.explode(rows).alias("row"), "period").select("row.*", "period")


def mix(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    smoothing: float = 0.7,
    block_chars: int = 100_000,
    period: int = 1000,
    chunk_chars: int = 4_000_000,
) -> DataFrame:
    """Give every document of ``docs`` (``doc_id``, ``text``, ``source``) its place in the mix.

    ``weights`` maps sources to target weights, and others count as 1.
    Without it a source weighs its number of characters to the power of
    ``smoothing``, which favours small sources.  A document counts as its
    characters and one more, and belongs to the block of its source in which it
    begins.  Sources are shuffled by a hash of ``doc_id``.

    All rows and columns stay; ``mix_slot`` and then ``mix_offset`` order them.
    Columns of those names are replaced.  A null source is the source named by
    the empty string, a null text counts as empty, and repeated rows have places
    of their own.  An empty table stays empty.
    """
    own = "mix_"  # columns for intermediate results begin so that no column of the documents does
    while any(c.lower().startswith(own) for c in docs.columns if c not in ADDED):
        own += "_"
    size, chunk, start, chars, quota, slots, length, chunks = (own + x for x in ("size", "chunk", "start", "chars", "quota", "slots", "length", "chunks"))

    sized = docs.drop(*ADDED).withColumns(
        {"mix_source": F.coalesce("source", F.lit("")), size: F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1}
    )
    totals = sized.groupBy("mix_source").agg(F.sum(size).alias(chars))
    if weights is None:
        weight = F.pow(chars, F.lit(smoothing))
    else:
        given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None).cast("map<string,double>")
        weight = F.coalesce(F.try_element_at(given, F.col("mix_source")), F.lit(1.0)).cast("double")
    plan = schedule(totals.select(F.col("mix_source").alias("source"), weight.alias("weight")), period)
    plan = plan.toDF("mix_source", quota, slots, length)
    # One row per source, and as many slots as a period has.
    plan = F.broadcast(plan.join(totals.select("mix_source", F.ceil(F.col(chars) / chunk_chars).cast("int").alias(chunks)), "mix_source"))

    # A source may hold most of the corpus, so it is summed up in chunks, whose own totals give each chunk's start.
    order = F.xxhash64("doc_id")
    placed = sized.join(plan, "mix_source").withColumn(chunk, F.pmod(F.xxhash64(order), F.col(chunks)).cast("int"))
    before = Window.partitionBy("mix_source").orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("mix_source", chunk).agg(F.sum(size).alias(chars))
    starts = starts.select("mix_source", chunk, F.coalesce(F.sum(chars).over(before), F.lit(0)).alias(start))
    within = Window.partitionBy("mix_source", chunk).orderBy(order, "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("mix_offset", F.coalesce(F.sum(size).over(within), F.lit(0)))
    placed = placed.join(starts, ["mix_source", chunk]).withColumn("mix_offset", F.col("mix_offset") + F.col(start))
    block = F.floor(F.col("mix_offset") / block_chars)
    slot = F.floor(F.col("mix_block") / F.col(quota)) * F.col(length) + F.get(slots, F.pmod(F.col("mix_block"), F.col(quota)).cast("int"))
    return placed.withColumn("mix_block", block).withColumn("mix_slot", slot).select(*[c for c in docs.columns if c not in ADDED], *ADDED)


def in_mixed_order(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with its own columns, sorted into the mix; files written from it follow that order."""
    mixed = mix(docs, **options)
    return mixed.orderBy("mix_slot", "mix_source", "mix_offset").drop(*ADDED)
