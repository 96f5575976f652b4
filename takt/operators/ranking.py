"""Exact ranks and running values that do not put a hot key in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chunked_row_number(df: DataFrame, keys: list[str], order_cols: list[str],
                       bucket: str, out: str = "rank") -> DataFrame:
    """``row_number()`` over ``keys`` ordered by ``order_cols``, computed per bucket.

    ``bucket`` must not decrease along ``order_cols`` (a time or id bucket of the
    ordering itself).  Rows are numbered inside each (key, bucket) and shifted by
    the number of rows of the key in earlier buckets, which come from a partial
    aggregate with one row per (key, bucket).  A key holding a large share of
    the rows is thus spread over as many tasks as it has buckets.
    """
    local = df.withColumn(
        "_local_rank", F.row_number().over(Window.partitionBy(*keys, bucket).orderBy(*order_cols)))
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("_n"))
    # Without keys the offsets run over one row per bucket: small by construction.
    by_key = Window.partitionBy(*keys) if keys else Window
    earlier = by_key.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, bucket,
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (local.join(offsets, [*keys, bucket])
            .withColumn(out, F.col("_local_rank") + F.col("_offset"))
            .drop("_local_rank", "_offset"))


def keyed_row_number(df: DataFrame, keys: list[str], order_cols: list[str], bucket: str,
                     out: str = "rank", most: int = 200_000) -> DataFrame:
    """``row_number()`` over ``keys``, of which few have many rows; ``df`` is read more than once.

    One shuffle by ``keys`` numbers the rows.  Only keys with more than ``most``
    rows, found by counting hashes, are numbered per bucket, which shuffles more.
    """
    key = F.xxhash64(*keys)
    large = [r[0] for r in df.groupBy(key.alias("key")).count().where(F.col("count") > most).select("key").collect()]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    if not large:
        return df.withColumn(out, number)
    return df.where(~key.isin(large)).withColumn(out, number).unionByName(
        chunked_row_number(df.where(key.isin(large)), keys, order_cols, bucket, out))


def chunked_running_max(df: DataFrame, keys: list[str], order_cols: list[str], bucket: str,
                        value: str, out: str) -> DataFrame:
    """Largest ``value`` over *earlier* rows of the same key, computed per bucket.

    Inside a (key, bucket) a window gives the maximum over earlier rows; the
    maximum over earlier buckets comes from one pre-aggregated row per
    (key, bucket).  The overall value is the larger of the two (NULL if none).
    """
    before = Window.partitionBy(*keys, bucket).orderBy(*order_cols) \
                   .rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_local_max", F.max(value).over(before))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*keys, bucket, F.max("_bucket_max").over(earlier).alias("_prior_max"))
    return (local.join(prior, [*keys, bucket])
            .withColumn(out, F.greatest("_local_max", "_prior_max"))
            .drop("_local_max", "_prior_max"))


def span_bucket(df: DataFrame, column: str, n_buckets: int = 4096):
    """A bucket expression splitting the observed range of ``column`` evenly."""
    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    lo = row["lo"] or 0
    width = max(1, ((row["hi"] or 0) - lo) // n_buckets + 1)
    return F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("long")


def chunked_running_sum(df: DataFrame, keys: list[str], order_cols: list[str], bucket: str,
                        sums: dict[str, str]) -> DataFrame:
    """Sums over *earlier* rows of the same key, computed per bucket; 0 for a key's first row.

    ``sums`` maps a value column to the name of its running sum.  As with the
    other chunked values, ``bucket`` must not decrease along ``order_cols``, and
    only one pre-aggregated row per (key, bucket) is summed across buckets.
    """
    before = Window.partitionBy(*keys, bucket).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumns({out: F.coalesce(F.sum(value).over(before), F.lit(0)) for value, out in sums.items()})
    offsets = df.groupBy(*keys, bucket).agg(*[F.sum(value).alias(f"_{out}") for value, out in sums.items()]).select(
        *keys, bucket, *[F.coalesce(F.sum(f"_{out}").over(earlier), F.lit(0)).alias(f"_{out}") for out in sums.values()])
    return local.join(offsets, [*keys, bucket]).withColumns(
        {out: F.col(out) + F.col(f"_{out}") for out in sums.values()}).drop(*[f"_{out}" for out in sums.values()])


def magnitude_bucket(value, steps: int = 64):
    """A bucket of non-negative numbers that grows with them, ``steps`` to each doubling."""
    return F.floor(F.log2(value.cast("double") + 1) * steps).cast("long")
