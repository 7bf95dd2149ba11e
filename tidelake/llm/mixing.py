"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mixture over the share it has.  A
document's number of copies is the value at which the Poisson distribution of that mean passes a
number between 0 and 1 drawn by hashing its id and text.  So the same document is repeated the same number of
times in every run, documents are drawn independently of one another, and no counting across tasks
is needed.  The copies are then dealt out and ordered by a hash: a global shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelake.llm.tables import stored

#: The largest mean of a single draw; the probability of no copy, exp(-mean), must stay a normal double.
LARGEST_MEAN = 500.0


def uniform(*columns: Column, seed: int | Column) -> Column:
    """A repeatable number strictly between 0 and 1 for each row."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) + 0.5) / float(1 << 53)


def poisson_cdf(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... up to where the rest is below the resolution of a double."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def add(state: Column, k: Column) -> Column:
        p = state["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["sums"])


def repetition_rates(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.7,
    epochs: float = 1.0,
    max_rate: float = 100.0,
) -> DataFrame:
    """(source, rate) for every source of ``documents``, sized by characters.

    ``weights`` gives target shares by source; a source that it lacks gets none, and rates are
    scaled so that the mixture has ``epochs`` times the characters of the input.  Without weights a
    source's share is its size to the power ``smoothing``, which lifts small sources, the more so the
    larger the rest is.  A rate above ``max_rate`` that comes from ``weights`` is taken for an error
    in them and refused.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).cast("double").alias("size"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("size", F.lit(smoothing)))
    else:
        pairs = [F.lit(x) for item in weights.items() for x in (item[0], float(item[1]))]
        sizes = sizes.withColumn("weight", F.coalesce(F.try_element_at(F.create_map(*pairs), F.coalesce("source", F.lit(""))), F.lit(0.0)))
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rates = sizes.crossJoin(F.broadcast(total)).select(  # the other side is a single row
        "source", (F.lit(epochs) * F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).alias("rate")
    )
    if weights is None:
        return rates
    refused = F.raise_error(F.concat(F.lit("repetition rate too high for source "), F.coalesce("source", F.lit("null"))))
    return rates.withColumn("rate", F.when(F.col("rate") > max_rate, refused.cast("double")).otherwise(F.col("rate")))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    smoothing: float = 0.7,
    epochs: float = 1.0,
    seed: int = 17,
    broadcast_sources: int = 1000,
    max_rate: float = 100.0,
) -> DataFrame:
    """``documents`` with each row repeated towards its source's target share, in random order.

    Returns the columns of ``documents`` and ``copy`` (1, 2, ...).  A document may get no copy: that
    is how a source is thinned.  A null source is a source of its own; a null text has one character
    fewer than none to offer and is mixed like any other row.  Rows that repeat a doc_id and text get
    the same number of copies; rows without a doc_id are told apart by their text.  An empty table gives no rows.  A column that is already called
    ``copy`` is replaced.

    A rate above ``LARGEST_MEAN`` is split into equal parts that are drawn one by one: the sum of
    independent Poisson numbers is a Poisson number of the summed mean.
    """
    rates = repetition_rates(documents, weights, smoothing, epochs, max_rate)
    rates = rates.withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
    rates = stored(rates.select("source", "parts", poisson_cdf(F.col("rate") / F.col("parts")).alias("cdf")), "rates")
    if rates.limit(broadcast_sources + 1).count() <= broadcast_sources:
        rates = F.broadcast(rates)
    rates = rates.select(F.col("source").alias("__source"), F.col("parts").alias("__parts"), F.col("cdf").alias("__cdf"))
    docs = documents.drop("copy")
    draws = F.transform(F.sequence(F.lit(0), F.col("__parts") - 1), lambda i: uniform(F.col("doc_id"), F.col("text"), F.lit("copies"), seed=F.lit(seed) + i))
    copies = F.aggregate(draws, F.lit(0), lambda n, draw: n + F.size(F.filter("__cdf", lambda p: p <= draw)))
    drawn = docs.join(rates, F.col("source").eqNullSafe(F.col("__source"))).withColumn("__copies", copies).where("__copies > 0")
    repeated = drawn.select(*(F.col(f"`{c}`") for c in docs.columns), F.explode(F.sequence(F.lit(1), "__copies")).alias("copy"))
    place = F.xxhash64("doc_id", "text", "copy", F.lit(seed))
    return repeated.withColumn("__place", place).repartition("__place").sortWithinPartitions("__place").drop("__place")
