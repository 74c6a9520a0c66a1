"""Mix sources to target weights by Poisson resampling, using only DataFrame functions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    exp,
    lit,
    ln,
    map_from_arrays,
    octet_length,
    posexplode,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from rookery.llm.corpus import restore_document_columns
from rookery.operators.joins import attach_key_total
from rookery.storage.scratch import store


def mixing_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return one row per `source` with its `n_docs`, `size`, target `share` and required sampling `rate`.

    `weights` need not sum to 1, and unlisted sources get zero weight. By default, a source's weight is
    size ** (1 / `temperature`), which upsamples small sources. The mix is `epochs` times the size of
    the input. `size` measures a document and defaults to bytes of text; pass a token count column or
    the literal 1 to compute shares by tokens or by documents.

    Null is treated as its own source, and a null size as 0. A source of size 0 has share and rate 0.
    """
    if temperature <= 0 or epochs < 0 or min((weights or {}).values(), default=0) < 0:
        raise ValueError(
            "temperature must be positive, and weights and epochs must not be negative"
        )
    size = zeroifnull(octet_length("text") if size is None else size)
    sizes = docs.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum(size).alias("size")
    )
    sources = store(sizes, "sources")
    weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _source_weight(col("source"), weights)
    )
    weight = when(col("size") > 0, weight)
    total_weight, total_size = (
        sources.agg(F.sum(column)).scalar() for column in (weight, "size")
    )
    shares = sources.withColumn("share", zeroifnull(try_divide(weight, total_weight)))
    return shares.withColumn(
        "rate", zeroifnull(try_divide(col("share") * epochs * total_size, "size"))
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each document Poisson(rate) times, using its source's rate, and shuffle the result.

    `rates` comes from `mixing_rates`. The result has the input columns, a zero-based `copy_no`, and
    the `shuffle_key` it is globally sorted by. Counts and order are derived from hashes of `seed`,
    `doc_id` and `text`, so they are deterministic across clusters and retries.

    Null ids and null or empty texts are sampled normally. Rows with the same id and text get the same
    random draw, and their copies tie in the sort order. Empty input gives empty output. Existing
    `copy_no` or `shuffle_key` columns are overwritten.
    """
    packed = docs.select("source", struct("*").alias("doc"))
    with_rates = attach_key_total(
        packed, rates.select("source", "n_docs", "rate"), ["source"]
    )
    hashed = with_rates.withColumn(
        "draw", xxhash64(lit(seed), "doc.doc_id", "doc.text")
    )
    uniform = shiftrightunsigned("draw", 11) / float(2**53)
    sampled = hashed.withColumn(
        "copies", array_repeat("draw", poisson_quantile(uniform, col("rate")))
    )
    copies = sampled.select("doc", posexplode("copies").alias("copy_no", "draw"))
    keyed = copies.withColumns(
        {"key": xxhash64("draw", "copy_no"), "origin": spark_partition_id()}
    )
    # The secondary sort key avoids skew by letting many identical rows span several partitions.
    return restore_document_columns(
        keyed.orderBy("key", "origin"), copy_no=col("copy_no"), shuffle_key=col("key")
    )


def poisson_quantile(uniform: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds `uniform`.

    The PMF is computed in log space because exp(-mean) underflows for means in the hundreds. The sum
    is truncated where the remaining tail is below double precision.
    """
    max_count = ceil(mean + 9 * sqrt(mean) + 20).cast("int")

    def make_state(count: Column, log_pmf: Column, prev_cdf: Column) -> Column:
        cdf = prev_cdf + exp(log_pmf)
        return struct(
            count.alias("count"), log_pmf.alias("log_mass"), cdf.alias("reached")
        )

    def step(acc: Column, count: Column) -> Column:
        next_state = make_state(
            count, acc["log_mass"] + ln(mean / count), acc["reached"]
        )
        return when(acc["reached"] > uniform, acc).otherwise(next_state)

    return aggregate(
        sequence(lit(1), max_count), make_state(lit(0), -mean, lit(0.0)), step
    )["count"]


def _source_weight(source: Column, weights: Mapping[str | None, float]) -> Column:
    named_weights = {
        name: float(weight) for name, weight in weights.items() if name is not None
    }
    names = lit(list(named_weights)).cast("array<string>")
    values = lit(list(named_weights.values())).cast("array<double>")
    matched_weight = try_element_at(map_from_arrays(names, values), source)
    return when(source.isNull(), lit(weights.get(None))).otherwise(matched_weight)
