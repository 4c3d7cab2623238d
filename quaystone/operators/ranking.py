"""Global ordering without funnelling rows through one task.

A window with no partition key sorts every row on a single task.  These
helpers rank and neighbour rows with a range-partitioned sort instead: each
partition numbers its rows locally and adds the row count of all earlier
partitions, which is one small row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaystone.session import ensure_checkpoint_dir


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_num") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``.

    Ties get distinct, arbitrary positions, so ``order`` should be total when
    positions must be reproducible.  The sorted, tagged rows are
    checkpointed to the shared checkpoint folder so the per-partition counts
    and the rows they offset always come from the same sort, even if an
    executor is lost and its work is redone.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    # One row per partition: how many rows come before it.
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_offset", F.coalesce(
                   F.sum("_n").over(Window.orderBy("_part")
                                    .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)))
               .select("_part", "_offset"))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    # One row per partition of the sort: bounded by the shuffle width.
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, F.col("_offset") + local + 1)
            .drop("_part", "_seq", "_offset"))


def previous_value(df: DataFrame, value: str, name: str = "previous") -> DataFrame:
    """For a column of distinct values, add ``name``: the next smaller value
    (NULL for the smallest).

    Values are numbered in a range-partitioned sort (``global_row_number``),
    whose sampled bounds balance the partitions whatever the values'
    spread; each value then meets its predecessor by an equi-join on the
    row number, so no task holds more than its share of the values.
    """
    ranked = global_row_number(df, [F.col(value).asc()], "_rn")
    before = ranked.select((F.col("_rn") + 1).alias("_rn"), F.col(value).alias(name))
    return ranked.join(before, "_rn", "left").drop("_rn")


def running_min(df: DataFrame, key: str, order: list[Column], values: dict[str, str],
                include_current: bool = True, largest: bool = False) -> DataFrame:
    """Add one column per ``values`` item (output name -> input column): the
    minimum of the input over the rows of the same ``key`` that come before
    each row in ``order`` (and the row itself when ``include_current``), or the
    maximum when ``largest``.

    The rows are range-partitioned on ``(key, order)``, so a key with very
    many rows is split over several tasks.  Each task scans its slice of a
    key; the minimum carried in from earlier slices of the same key comes
    from one row per slice.  The sorted rows are checkpointed so both uses
    of the slices see the same split.
    """
    ensure_checkpoint_dir(df.sparkSession)
    over_rows, of_two = (F.max, F.greatest) if largest else (F.min, F.least)
    k = F.col(f"`{key}`")
    tagged = (df.orderBy(k, *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    end = Window.currentRow if include_current else -1
    in_slice = Window.partitionBy("_part", k).orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, end)
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    names = list(values)
    carry = (tagged.groupBy("_part", k)
             .agg(*[over_rows(values[n]).alias(f"_slice_{i}") for i, n in enumerate(names)])
             .select(F.col("_part").alias("_cpart"), k.alias("_ckey"),
                     *[over_rows(f"_slice_{i}").over(before).alias(f"_carry_{i}")
                       for i in range(len(names))]))
    out = tagged.select("*", *[over_rows(values[n]).over(in_slice).alias(f"_run_{i}")
                               for i, n in enumerate(names)])
    # NULL is a key of its own, so the slices are matched null-safely.
    out = out.join(carry, (F.col("_part") == F.col("_cpart")) & k.eqNullSafe(F.col("_ckey")),
                   "left").drop("_cpart", "_ckey")
    for i, n in enumerate(names):
        out = out.withColumn(n, of_two(f"_run_{i}", f"_carry_{i}"))
    return out.drop("_part", "_seq", *[f"_run_{i}" for i in range(len(names))],
                    *[f"_carry_{i}" for i in range(len(names))])
