"""Row-counted rolling frames over one series.

A rolling statistic of n rows is NULL unless all n inputs of its frame are
present: the first complete value is on a series' n-th row and any missing
input blanks the n frames that contain it.  Frames count rows, not days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def series_window(keys=("market",), order: str = "reg_date") -> WindowSpec:
    """Whole-series window: one partition per key, ordered by time."""
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the n-1 rows before it."""
    return w.rowsBetween(-(n - 1), 0)


def _guard(x: Column, w: WindowSpec, n: int, value: Column) -> Column:
    return F.when(F.count(x).over(trailing(w, n)) == n, value)


def full_mean(x: Column, w: WindowSpec, n: int) -> Column:
    return _guard(x, w, n, F.avg(x).over(trailing(w, n)))


def full_min(x: Column, w: WindowSpec, n: int) -> Column:
    return _guard(x, w, n, F.min(x).over(trailing(w, n)))


def full_max(x: Column, w: WindowSpec, n: int) -> Column:
    return _guard(x, w, n, F.max(x).over(trailing(w, n)))


def full_sd(x: Column, w: WindowSpec, n: int) -> Column:
    """Sample standard deviation of a complete frame."""
    return _guard(x, w, n, F.stddev_samp(x).over(trailing(w, n)))


def full_mean_abs_dev(x: Column, w: WindowSpec, n: int) -> Column:
    """Mean absolute deviation of a complete frame about that frame's mean."""
    frame = trailing(w, n)
    values = F.collect_list(x).over(frame)
    mean = F.avg(x).over(frame)
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + F.abs(v - mean))
    return _guard(x, w, n, total / F.lit(float(n)))


def with_full_means(df: DataFrame, x: str, w: WindowSpec, sizes, name: str,
                    direct_limit: int = 50) -> DataFrame:
    """Add complete-frame means of column ``x`` for every n in ``sizes`` as ``name.format(n)``.

    A sliding frame re-aggregates all n rows for every row, so a 200-row mean
    costs 200 updates per row.  Frames longer than ``direct_limit`` whose half
    is also requested are built from it instead: the n-row sum is the n/2-row
    sum plus the same sum n/2 rows earlier (``lag``), and so is the count that
    guards completeness.  A missing earlier row gives a NULL lag, so a partial
    frame stays NULL.  Only the floating-point summation order differs from a
    direct frame.
    """
    sizes = sorted(set(sizes))
    composed = [n for n in sizes if n > direct_limit and n % 2 == 0 and n // 2 in sizes]
    tmp_s, tmp_c = (lambda n: f"_fm_{x}_s{n}"), (lambda n: f"_fm_{x}_c{n}")
    out = df.withColumns({
        k: v for n in sizes if n not in composed
        for k, v in ((tmp_s(n), F.sum(x).over(trailing(w, n))),
                     (tmp_c(n), F.count(x).over(trailing(w, n))))})
    for n in composed:
        h = n // 2
        out = out.withColumns({
            tmp_s(n): F.col(tmp_s(h)) + F.lag(tmp_s(h), h).over(w),
            tmp_c(n): F.col(tmp_c(h)) + F.lag(tmp_c(h), h).over(w)})
    out = out.withColumns({name.format(n): F.when(F.col(tmp_c(n)) == n,
                                                  F.col(tmp_s(n)) / F.lit(float(n)))
                           for n in sizes})
    return out.drop(*[t(n) for n in sizes for t in (tmp_s, tmp_c)])


def safe_div(a: Column, b: Column) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return F.try_divide(a, b)


def preceding_sums(df: DataFrame, keys, order: str, block: str, cols) -> DataFrame:
    """Add ``<c>_before``: the sum of ``c`` over earlier rows of the same key, in ``order``.

    A plain running window would sort a whole key's history in one task, so
    one busy key could hold a large share of all rows there.  The sums are
    taken in two levels instead: within each time ``block`` of a key (one
    window partition per block), plus an offset summed over the key's earlier
    blocks from the small per-block totals, joined back.  As with a window
    sum, NULLs are skipped and the result is NULL when no earlier row has a
    value.  Keys, block and order must be non-NULL and unique together.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, block).orderBy(order) \
        .rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, block).agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    offsets = totals.select(*keys, block,
                            *[F.sum(f"_t_{c}").over(earlier).alias(f"_o_{c}") for c in cols])
    out = df.withColumns({f"_i_{c}": F.sum(c).over(within) for c in cols}) \
        .join(offsets, [*keys, block])
    sums = {}
    for c in cols:
        o, i = F.col(f"_o_{c}"), F.col(f"_i_{c}")
        sums[f"{c}_before"] = F.when(o.isNotNull() | i.isNotNull(),
                                     F.coalesce(o, F.lit(0)) + F.coalesce(i, F.lit(0)))
    return out.withColumns(sums).drop(*[f"_{p}_{c}" for p in "oi" for c in cols])
