"""Mixing the sources of a corpus to target weights by repeating documents.

The words of each source are added up, and the words of all sources together are
shared out by weight. No source gives more than ``max_repeats`` times its size; what it
cannot give goes to the others by weight. A source's target over its size is its
repetition rate. Each document is emitted floor(rate) times, and once more if a hash of
its ``doc_id`` falls below the fraction that is left. A few very long documents can
take such a draw far from its target, so each source tries several seeds and keeps the
one that comes closest.

Defined results: null and empty texts have size 0 and are repeated like any other; a
source without words has target 0 and gives nothing; the null source is a source like
any other; rows with equal ``doc_id`` share one draw; an empty table gives an empty
mixture. The same input always gives the same mixture, however it is partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storagebench.llm.columns import word_count
from storagebench.operators.aggregates import range_parts
from storagebench.session import cut_lineage

#: Draws a source chooses from.
SEEDS = 32
#: Up to so many sources, their rates are sent to every executor.
BROADCAST_SOURCES = 10_000


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` (in words) of each row, stored, so texts are read once."""
    return cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))


def cycled_weights(sizes: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """``source`` and ``weight``: the sources in order, null last, get the weights of ``cycle`` over and over."""
    order = F.col("source").asc_nulls_last()
    sources = range_parts(sizes.select("source").distinct(), order)
    before = F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    parts = sources.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("_part").orderBy(order)) - 1
    weights = F.array(*(F.lit(float(weight)) for weight in cycle))
    return sources.join(parts, "_part").select("source", F.get(weights, (place % len(cycle)).cast("int")).alias("weight"))


def _with_targets(sources: DataFrame, max_repeats: float) -> DataFrame:
    """Add ``target``, the words each source gives."""
    most = F.col("source_size") * F.lit(float(max_repeats))
    exact = F.col("weight").cast("decimal(28,9)")  # sums do not depend on the order of rows
    total, weights = sources.agg(F.sum("source_size"), F.sum(exact)).first()
    level, before = float(total or 0) / float(weights or 1), None
    while level != before:
        wanted = F.col("weight") * F.lit(level)
        given, weights = sources.agg(F.sum(F.when(wanted > most, F.col("source_size"))), F.sum(F.when(wanted <= most, exact))).first()
        before = level
        if weights:
            level = (total - max_repeats * (given or 0)) / float(weights)
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), most))


def _drawn(seed: int | Column) -> Column:
    """Whether a document gets the additional copy."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    place = F.shiftrightunsigned(F.xxhash64(seed, F.col("doc_id")), 11) * F.lit(2.0**-53)
    return place < F.col("rate") - F.floor("rate")


def _join_rates(docs: DataFrame, rates: DataFrame) -> DataFrame:
    few = rates.count() <= BROADCAST_SOURCES
    rates = rates.withColumnRenamed("source", "rated_source")
    return docs.join(F.broadcast(rates) if few else rates, F.col("source").eqNullSafe(F.col("rated_source"))).drop("rated_source")


def mixing_rates(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``target``, ``rate`` (target over size) and ``seed``.

    ``weights`` has ``source`` and ``weight``; a source that it lacks gives nothing.
    """
    weights = weights.withColumnRenamed("source", "weighted_source")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = totals.join(weights, F.col("source").eqNullSafe(F.col("weighted_source")), "left")
    sources = cut_lineage(known.select("source", "source_size", F.coalesce("weight", F.lit(0.0)).cast("double").alias("weight")))
    rate = F.coalesce(F.try_divide("target", F.col("source_size").cast("double")), F.lit(0.0))
    rated = cut_lineage(_with_targets(sources, max_repeats).select("source", "source_size", "target", rate.alias("rate")))
    draws = [F.sum(F.when(_drawn(seed), F.col("size")).otherwise(0)).alias(f"draw{seed}") for seed in range(SEEDS)]
    tried = _join_rates(sizes, rated).groupBy("source", "source_size", "target", "rate").agg(*draws)
    missing = F.col("target") - F.floor("rate") * F.col("source_size")
    gaps = F.array(*(F.struct(F.abs(F.col(f"draw{seed}") - missing).alias("gap"), F.lit(seed).alias("seed")) for seed in range(SEEDS)))
    return cut_lineage(tried.select("source", "source_size", "target", "rate", F.array_min(gaps)["seed"].alias("seed")))


def _copies() -> Column:
    return (F.floor("rate") + _drawn(F.col("seed")).cast("int")).cast("int")


def plan_mixture(sizes: DataFrame, weights: DataFrame, max_repeats: float = 3) -> DataFrame:
    """How often each row of ``document_sizes`` is emitted: its columns, its source's rates, and ``copies``."""
    return _join_rates(sizes, mixing_rates(sizes, weights, max_repeats)).withColumn("copies", _copies())


def mix_documents(docs: DataFrame, weights: DataFrame, max_repeats: float = 3) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture takes it."""
    rates = mixing_rates(document_sizes(docs), weights, max_repeats)
    whole = docs.select("doc_id", "source", F.struct(*(f"`{name}`" for name in docs.columns)).alias("row"))
    emitted = _join_rates(whole, rates).select("row", F.explode(F.array_repeat(F.lit(0), _copies())))
    return emitted.select("row.*")
