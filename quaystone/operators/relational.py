"""Relational building blocks: projections, dedup, unions, reshaping.

Each takes and returns a DataFrame and adds no action of its own unless its
docstring says so.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaystone.functions.time import time_literal
from quaystone.operators.joins import broadcast_if_small
from quaystone.operators.ranking import global_row_number
from quaystone.session import ensure_checkpoint_dir


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


# --- projections and filters -------------------------------------------------

def select_star_except(df: DataFrame, exclude: Iterable[str] = (), prefix: str = "",
                       suffix: str = "") -> DataFrame:
    """All columns but ``exclude`` (compared without case), in table order,
    renamed ``prefix + name + suffix``."""
    dropped = {c.lower() for c in exclude}
    return df.select([_quoted(c).alias(f"{prefix}{c}{suffix}")
                      for c in df.columns if c.lower() not in dropped])


def nullify_empty_strings(df: DataFrame) -> DataFrame:
    """'' -> NULL in every string column; other columns pass unchanged."""
    strings = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.select([F.nullif(_quoted(c), F.lit("")).alias(c) if c in strings else _quoted(c)
                      for c in df.columns])


def filter_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of ``keys`` is NULL."""
    cond = None
    for k in keys:
        cond = _quoted(k).isNotNull() if cond is None else cond & _quoted(k).isNotNull()
    return df if cond is None else df.where(cond)


def filter_not_after(df: DataFrame, ts: str, as_of: dt.datetime | str,
                     lag: dt.timedelta = dt.timedelta(0)) -> DataFrame:
    """Keep rows whose ``ts`` is at or before ``as_of - lag``; NULL times go."""
    cutoff = time_literal(as_of) - F.lit(lag)
    return df.where(_quoted(ts) <= cutoff)


# --- dedup ---------------------------------------------------------------------

def deduplicate_ordered(df: DataFrame, partition_by: Sequence[str],
                        order_by: Sequence[Column]) -> DataFrame:
    """Exactly one row per ``partition_by`` key: the first under ``order_by``.

    ``row_number() == 1`` lets Spark apply a partial group limit before the
    shuffle, so each map task forwards at most one row per key and a hot key
    does not pile up on one reducer.
    """
    w = Window.partitionBy(*[_quoted(c) for c in partition_by]).orderBy(*order_by)
    return (df.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


# --- unions --------------------------------------------------------------------

def union_relations(relations: Mapping[str, DataFrame],
                    column_override: Mapping[str, str] | None = None,
                    include: Sequence[str] = (), exclude: Sequence[str] = (),
                    source_column_name: str | None = "_dbt_source_relation",
                    where: str | None = None) -> DataFrame:
    """UNION ALL by column name, in first-seen column order.

    Missing columns are NULL; a column takes the first type seen unless
    ``column_override`` names one; ``source_column_name`` (first column)
    holds each row's relation name.  ``include`` and ``exclude`` are
    mutually exclusive and compare without case.
    """
    if include and exclude:
        raise ValueError("include and exclude cannot both be given")
    override = {k.lower(): v for k, v in (column_override or {}).items()}
    inc = {c.lower() for c in include}
    exc = {c.lower() for c in exclude}
    order: list[str] = []
    types: dict[str, T.DataType | str] = {}
    for df in relations.values():
        for f in df.schema.fields:
            key = f.name.lower()
            if (inc and key not in inc) or key in exc or key in types:
                continue
            order.append(f.name)
            types[key] = override.get(key, f.dataType)
    parts = []
    for name, df in relations.items():
        present = {c.lower(): c for c in df.columns}
        cols = [] if source_column_name is None else [F.lit(name).alias(source_column_name)]
        for c in order:
            src = present.get(c.lower())
            col = _quoted(src) if src is not None else F.lit(None)
            cols.append(col.cast(types[c.lower()]).alias(c))
        part = df.select(cols)
        parts.append(part.where(where) if where else part)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reshaping -----------------------------------------------------------------

def unpivot_columns(df: DataFrame, cast_to: str = "string", exclude: Sequence[str] = (),
                    remove: Sequence[str] = (), field_name: str = "field_name",
                    value_name: str = "value") -> DataFrame:
    """Wide -> long: one row per input row and value column, NULLs kept.

    ``exclude`` columns stay as ids, ``remove`` columns are dropped; values
    are cast to ``cast_to``.  One pass (Expand), not one scan per column.
    """
    ids = [c for c in df.columns if c in exclude]
    values = [c for c in df.columns if c not in exclude and c not in remove]
    typed = df.select(*[_quoted(c) for c in ids],
                      *[_quoted(c).cast(cast_to).alias(c) for c in values])
    return typed.unpivot(ids, values, field_name, value_name)


def pivot_values(df: DataFrame, group_by: Sequence[str], column: str, values: Sequence[str],
                 then_value: Column | str | int = 1, else_value: Column | int | None = 0,
                 agg: str = "sum", prefix: str = "", suffix: str = "",
                 cmp: str = "=", cast_to: str | None = None) -> DataFrame:
    """One aggregate column per value: ``agg(CASE WHEN column <cmp> value
    THEN then_value ELSE else_value END)``.

    Unlike ``GroupedData.pivot`` a non-matching row contributes
    ``else_value`` (default 0), so an absent value sums to 0, not NULL.
    Partial aggregation runs before the shuffle.
    """
    ops = {"=": lambda a, b: a == b, "!=": lambda a, b: a != b, "<": lambda a, b: a < b,
           ">": lambda a, b: a > b, "<=": lambda a, b: a <= b, ">=": lambda a, b: a >= b}
    if isinstance(then_value, Column):
        then_col = then_value
    elif isinstance(then_value, str):
        then_col = _quoted(then_value)
    else:
        then_col = F.lit(then_value)
    else_col = else_value if isinstance(else_value, Column) else F.lit(else_value)
    fn = getattr(F, agg)
    aggs = []
    for v in values:
        cond = ops[cmp](_quoted(column), F.lit(v))
        a = fn(F.when(cond, then_col).otherwise(else_col))
        if else_value is not None and not isinstance(else_value, Column):
            a = F.coalesce(a, F.lit(else_value))
        if cast_to:
            a = a.cast(cast_to)
        aggs.append(a.alias(f"{prefix}{v}{suffix}"))
    return df.groupBy(*[_quoted(c) for c in group_by]).agg(*aggs)


# --- value lists and scalars ---------------------------------------------------

def column_values(df: DataFrame, column: str, max_records: int | None = None,
                  default: Sequence[str] | None = None, where: str | None = None) -> DataFrame:
    """Distinct values of ``column`` with their row count, most frequent
    first (ties by value, NULL last), as ``value, n, rank``.

    With ``max_records`` only the first ranks are kept (a distributed
    top-k).  When the table has no rows the ``default`` list is returned in
    order with NULL counts; checking for rows is a one-row action.
    """
    src = df.where(where) if where else df
    counts = src.groupBy(_quoted(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    if max_records is not None:
        top = counts.orderBy(*order).limit(max_records)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    else:
        ranked = global_row_number(counts, order, "rank")
    ranked = ranked.select(F.col("value").cast("string"), "n", F.col("rank").cast("int"))
    if default is not None and src.isEmpty():
        spark = df.sparkSession
        rows = [(str(v), None, i + 1) for i, v in enumerate(default)]
        return spark.createDataFrame(rows, "value string, n bigint, rank int")
    return ranked


# Counters that `top_values` keeps per task.
VALUE_BUCKETS = 1 << 16


def top_values(df: DataFrame, column: str, k: int, buckets: int = VALUE_BUCKETS) -> DataFrame:
    """The ``k`` most frequent values of a column with very many, as ``value, n,
    rank`` in the order of ``column_values``.  Counts are exact; NULL is a value.

    Rows are first counted by a hash of their value, in a bounded number of buckets.
    The values of the fullest buckets give a count that the last of the top ``k``
    reaches at least, and a value that reaches it lies in a bucket that does so too.
    Only values of such buckets are then counted one by one, so the many rare ones
    are not shuffled.  Without frequent values every bucket qualifies and all values
    are counted.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(_quoted(column).alias("value")).withColumn(
        "_bucket", F.pmod(F.xxhash64("value"), F.lit(buckets)))
    sizes = values.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size")).checkpoint()

    def counted(chosen: DataFrame) -> DataFrame:
        # At most `buckets` numbers are sent to each task.
        return (values.join(F.broadcast(chosen.select("_bucket")), "_bucket", "left_semi")
                .groupBy("value").agg(F.count(F.lit(1)).alias("n")))

    fullest = counted(sizes.orderBy(F.col("_size").desc(), "_bucket").limit(k))
    last = fullest.orderBy(F.col("n").desc()).limit(k).agg(F.count("n").alias("found"), F.min("n").alias("n")).first()
    least = last.n if last.found == k else 0
    order = [F.col("n").desc(), F.col("value").asc_nulls_last()]
    return (counted(sizes.where(F.col("_size") >= least)).orderBy(*order).limit(k)
            .select("value", "n", F.row_number().over(Window.orderBy(*order)).alias("rank")))


def scalar_or_default(query: DataFrame, default, column: str | None = None) -> DataFrame:
    """One row, one column ``value``: the first cell of ``query``, or
    ``default`` when it has no rows.  An ordered query is cut with a
    distributed top-1."""
    c = _quoted(column or query.columns[0])
    first = query.limit(1)
    return first.agg(F.when(F.count(F.lit(1)) == 0, F.lit(default))
                     .otherwise(F.first(c.cast("string"))).alias("value"))


# --- row generation ------------------------------------------------------------

def generate_series(spark: SparkSession, upper_bound: int) -> DataFrame:
    """Integers 1..upper_bound in column ``generated_number``."""
    if upper_bound <= 0:
        raise ValueError("upper_bound must be positive")
    return spark.range(1, upper_bound + 1).select(F.col("id").alias("generated_number"))


_SPINE_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 7 * 86400}


def _steps_before(part: str, start: dt.datetime, end: dt.datetime) -> int:
    """How many steps of ``part`` from ``start`` cover the time before ``end``."""
    if part in _SPINE_UNITS:
        return -(-int((end - start).total_seconds()) // _SPINE_UNITS[part])
    step = {"month": 1, "quarter": 3, "year": 12}.get(part)
    if step is None:
        raise ValueError(f"unsupported date part {part!r}")
    # One more than the months between them; the caller drops what is past the end.
    return ((end.year - start.year) * 12 + end.month - start.month) // step + 1


def date_spine(spark: SparkSession, datepart: str, start_date: dt.date | dt.datetime,
               end_date: dt.date | dt.datetime) -> DataFrame:
    """One row per ``datepart`` from ``start_date`` (included) to ``end_date``
    (excluded), in column ``date_<datepart>``.

    Rows come from ``spark.range``, so the spine is generated in parallel.
    Steps count from the start: a monthly spine from the 31st has the last day
    of shorter months.
    """
    start = start_date if isinstance(start_date, dt.datetime) else \
        dt.datetime.combine(start_date, dt.time())
    end = end_date if isinstance(end_date, dt.datetime) else dt.datetime.combine(end_date, dt.time())
    n = max(0, _steps_before(datepart, start, end))
    unit = {"week": "DAY", "quarter": "MONTH"}.get(datepart, datepart.upper())
    mult = {"week": 7, "quarter": 3}.get(datepart, 1)
    start_lit = F.lit(start).cast("timestamp_ntz")
    value = F.timestamp_add(unit, F.col("id") * F.lit(mult), start_lit)
    return spark.range(0, n).select(value.alias(f"date_{datepart}")).where(
        F.col(f"date_{datepart}") < F.lit(end).cast("timestamp_ntz"))


# --- lookups -------------------------------------------------------------------

def lookup_enrich(df: DataFrame, lookup: DataFrame, key: str, columns: Mapping[str, str],
                  default: str | None = None, lookup_key: str | None = None) -> DataFrame:
    """Left-join ``lookup`` on ``key`` (named ``lookup_key`` there, if it differs)
    and add ``columns`` (output name -> lookup column), using ``default`` where a
    key is NULL or unknown."""
    picked = lookup.select(_quoted(lookup_key or key).alias("_lk"),
                           *[_quoted(src).alias(f"_lk_{out}") for out, src in columns.items()])
    joined = df.join(broadcast_if_small(picked), _quoted(key) == F.col("_lk"), "left")
    for out in columns:
        val = F.col(f"_lk_{out}")
        if default is not None:
            val = F.when(F.col("_lk").isNull(), F.lit(default)).otherwise(val)
        joined = joined.withColumn(out, val)
    return joined.drop("_lk", *[f"_lk_{out}" for out in columns])
