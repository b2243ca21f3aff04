"""Per-series ordered computations that stay parallel when one series is huge.

A plain window partitioned by sensor puts every row of a sensor into one task. A recorder
sensor can hold years of five-minute or one-second rows, and one household or campus may hold
a large share of a fleet, so the ordered steps here split each series into fixed time chunks:

1. Rows get `chunk = floor(order / span)`.
2. A small per-(series, chunk) summary is aggregated (partial aggregation happens map-side).
3. A window over that summary -- one row per chunk, not per reading -- carries what crosses a
   chunk boundary: the previous chunk's last row, or the running total of all earlier chunks.
4. The summary is joined back on (series, chunk) and a window partitioned by (series, chunk)
   finishes the job, so no task ever holds more than one chunk of one series.

Both joins and both windows share the (series, chunk) hash partitioning, so Spark plans one
exchange of the full rows per pass. Rows per chunk are bounded by the series' reading rate
times `span`, not by the size of the data. `spread` sizes the tasks of that exchange by rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Default chunk length in the units of the ordering column: seven days of epoch seconds.
DEFAULT_SPAN = 7 * 86400

# Exact running totals: amounts are summed as decimals so that the order in which partial
# sums are combined cannot change a rounded result.
SUM_TYPE = DecimalType(38, 10)

_CHUNK = "_chunk"

# Rows that one task sorts at a time; a few hundred bytes each.
ROWS_PER_TASK = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal `df`, which has about `rows` rows, out by `keys`, so many rows to a task.

    Left to itself, Spark sizes tasks by compressed bytes. Meter data compresses more than tenfold,
    so that the memory of a task would grow with the table for long.

    A task that deals rows out to more parts than `spark.shuffle.sort.bypassMergeThreshold` first gathers them
    in memory, and one scan can hold tens of millions. So rows go to that many parts at first, which
    takes no such memory, and from each of those to their own.
    """
    tasks, spark = -(-rows // ROWS_PER_TASK), df.sparkSession
    if tasks <= spark.sparkContext.defaultParallelism:  # one small task per core suffices
        return df
    # a join would exchange the rows again if they lay in fewer parts than shuffles have by default
    parts = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    direct = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    if parts > direct > 1:
        # under its own name, the key would let Spark drop this exchange in favour of the next
        df = df.withColumnRenamed(keys[0], "_dealt").repartition(direct, "_dealt", *keys[1:]).withColumnRenamed("_dealt", keys[0])
        parts = -(-parts // direct) * direct  # each of the first parts then feeds few of the others
    return df.repartition(parts, *keys)


# Rows of a small table that are sent to all tasks; a hundred bytes each.
ROWS_TO_ALL = 50_000


def beside_rows(facts: DataFrame, number: int | None) -> DataFrame:
    """Mark `facts`, of at most `number` rows, for a join with a table of far more rows.

    Spark would sort the larger table by the join's keys in tasks sized by compressed bytes, whose
    memory grows with the table for long. Marked so, only `facts` are held in memory and
    the other rows pass by. Without a `number`, Spark chooses.
    """
    if number is None:
        return facts
    return F.broadcast(facts) if number <= ROWS_TO_ALL else facts.hint("shuffle_hash")


def _chunk(order: str, span: float) -> Column:
    return F.floor(F.col(order) / F.lit(span)).cast("long")


def with_previous(df: DataFrame, keys: Sequence[str], order: str, columns: Sequence[str],
                  span: float = DEFAULT_SPAN, prefix: str = "prev_",
                  flag: str = "has_prev") -> DataFrame:
    """Add `<prefix><c>` for each column: its value on the preceding row of the same series.

    `flag` tells whether a preceding row exists, so a missing row and a null value differ.
    The ordering column must be unique within a series.
    """
    keys = list(keys)
    d = df.withColumn(_CHUNK, _chunk(order, span))
    last = (d.groupBy(*keys, _CHUNK)
            .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.col(order)).alias("_last")))
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    carry = last.select(*keys, _CHUNK, F.lag("_last").over(by_chunk).alias("_carry"))
    d = d.join(carry, [*keys, _CHUNK], "inner")
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    first = F.row_number().over(w) == 1
    cols = {prefix + c: F.when(first, F.col("_carry")[c]).otherwise(F.lag(c).over(w))
            for c in columns}
    cols[flag] = F.when(first, F.col("_carry").isNotNull()).otherwise(F.lit(True))
    return d.withColumns(cols).drop("_carry", _CHUNK)


def with_nearest(df: DataFrame, keys: Sequence[str], order: str, column: str,
                 span: float = DEFAULT_SPAN) -> DataFrame:
    """Add `before_<column>` and `after_<column>`: its nearest non-null value on an earlier and on
    a later row of the same series, null where there is none."""
    keys = list(keys)
    d = df.withColumn(_CHUNK, _chunk(order, span))
    at = F.when(F.col(column).isNotNull(), F.col(order))
    ends = d.groupBy(*keys, _CHUNK).agg(F.min_by(column, at).alias("_first"), F.max_by(column, at).alias("_last"))
    by_chunk = Window.partitionBy(*keys).orderBy(_CHUNK)
    earlier, later = (Window.unboundedPreceding, -1), (1, Window.unboundedFollowing)
    carry = ends.select(*keys, _CHUNK, F.last("_last", True).over(by_chunk.rowsBetween(*earlier)).alias("_before"),
                        F.first("_first", True).over(by_chunk.rowsBetween(*later)).alias("_after"))
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    return d.join(carry, [*keys, _CHUNK], "inner").withColumns({
        f"before_{column}": F.coalesce(F.last(column, True).over(w.rowsBetween(*earlier)), "_before"),
        f"after_{column}": F.coalesce(F.first(column, True).over(w.rowsBetween(*later)), "_after"),
    }).drop("_before", "_after", _CHUNK)


def with_running_sums(df: DataFrame, keys: Sequence[str], order: str,
                      sums: dict[str, str], span: float = DEFAULT_SPAN, frame: str = "rows",
                      counts: dict[str, str] | None = None, chunk: str | None = None) -> DataFrame:
    """Add running totals per series in `order`: `sums` maps output column -> amount column.

    A total is the exact (decimal) sum of the non-null amounts up to and including the row;
    it is null while no amount has been seen. `counts` maps output column -> amount column for
    running counts of non-null amounts. `frame='rows'` needs a unique order within a series;
    `frame='range'` gives rows with equal order the same total, ties included. `chunk` names a column
    that holds each row's chunk already; rows that lie together by it are not exchanged again.
    """
    keys = list(keys)
    counts = counts or {}
    d = df.withColumnRenamed(chunk, _CHUNK) if chunk else df.withColumn(_CHUNK, _chunk(order, span))
    aggs = []
    for out, src in sums.items():
        aggs.append(F.sum(F.col(src).cast(SUM_TYPE)).alias(f"_cs_{out}"))
        aggs.append(F.count(src).alias(f"_cn_{out}"))
    for out, src in counts.items():
        aggs.append(F.count(src).alias(f"_cc_{out}"))
    totals = d.groupBy(*keys, _CHUNK).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carried = [F.col(c).alias(c) for c in keys] + [F.col(_CHUNK)]
    for name in totals.columns:
        if name.startswith(("_cs_", "_cn_", "_cc_")):
            carried.append(F.sum(name).over(before).alias("_b" + name))
    base = totals.select(*carried)
    d = d.join(base, [*keys, _CHUNK], "inner")
    w = Window.partitionBy(*keys, _CHUNK).orderBy(order)
    w = (w.rowsBetween(Window.unboundedPreceding, Window.currentRow) if frame == "rows"
         else w.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    new = {}
    for out, src in sums.items():
        total = F.coalesce(F.col(f"_b_cs_{out}"), F.lit(0).cast(SUM_TYPE)) + F.coalesce(
            F.sum(F.col(src).cast(SUM_TYPE)).over(w), F.lit(0).cast(SUM_TYPE))
        seen = F.coalesce(F.col(f"_b_cn_{out}"), F.lit(0)) + F.count(src).over(w)
        new[out] = F.when(seen > 0, total)
    for out, src in counts.items():
        new[out] = F.coalesce(F.col(f"_b_cc_{out}"), F.lit(0)) + F.count(src).over(w)
    drop = [c for c in base.columns if c.startswith("_b_")] + [_CHUNK]
    return d.withColumns(new).drop(*drop)
