"""Stored tables as partitioned Parquet folders.

Replacing a slice of a table is a dynamic partition overwrite: only the
partitions present in the written frame are replaced.  When the new content
of a slice is computed from the table itself, it is first staged with
``checkpoint()`` in the shared checkpoint folder, which cuts the lineage so the
overwrite never reads the files it is replacing.  A partition whose new
content is empty is overwritten with an empty file of the table's schema.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.timecols import local_wall_clock
from tickframe.session import run_dir, shared_dir


def run_stamp() -> Column:
    """The run time as local wall-clock TIMESTAMP_NTZ, the same on every row of a query."""
    return local_wall_clock(F.current_timestamp())


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path``, or None when nothing was written there yet."""
    try:
        df = spark.read.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, *partition_by: str) -> DataFrame:
    """``df`` from a fresh folder of Parquet files, computed once; a checkpoint computes it twice."""
    path = run_dir(df.sparkSession, "stage")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _by_partition(df: DataFrame, partition_by) -> DataFrame:
    """Cluster rows by table partition before writing, so partitions get few files.

    Rows are range-partitioned on the partition columns and then a hash of the
    whole row.  Each writer task takes a contiguous run of partitions, so a
    partition is written by as few tasks as its size needs: small ones share
    a task, and one much larger than the rest is cut over several writers
    instead of landing in a single task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *partition_by, F.xxhash64(*df.columns))


def in_partitions(table: DataFrame, rows: DataFrame | list[Row], partition_by) -> DataFrame:
    """Stored rows of the partitions that ``rows`` fall in, read with a partition filter.

    A semi join on the partition columns would still scan every file of the
    table.  The distinct partition values of a batch are few (dates, months
    or hash buckets, bounded by the calendar or the bucket count), so they are
    collected and become a literal filter that prunes the scan to those
    folders.  Where the distinct values are known already, ``rows`` is their list.
    """
    partition_by = list(partition_by)
    values = [tuple(r) for r in (rows if isinstance(rows, list) else rows.select(*partition_by).distinct().collect())]
    if not values:
        return table.where(F.lit(False))
    if len(partition_by) == 1:
        (c,) = partition_by
        present = [v[0] for v in values if v[0] is not None]
        cond = F.col(c).isin(present)
        if len(present) < len(values):
            cond = cond | F.col(c).isNull()
        return table.where(cond)
    cond = None
    for v in values:
        match = None
        for c, x in zip(partition_by, v):
            term = F.col(c).isNull() if x is None else F.col(c) == F.lit(x)
            match = term if match is None else match & term
        cond = match if cond is None else cond | match
    return table.where(cond)


def overwrite_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace exactly the partitions present in ``df``."""
    (_by_partition(df, partition_by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def append(df: DataFrame, path: str, partition_by=()) -> None:
    if partition_by:
        df = _by_partition(df, partition_by)
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_new(spark: SparkSession, path: str, rows: DataFrame, key: str,
               buckets: int = 64) -> None:
    """Append the rows whose ``key`` is not stored at ``path`` yet.

    The table is partitioned by ``bucket = pmod(xxhash64(key), buckets)``.
    The batch's bucket numbers (at most ``buckets`` small integers) become a
    partition filter, so only the key column of the buckets the batch touches
    is read back, not the whole table.  ``rows`` must hold one row per key.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    table = read_table(spark, path)
    if table is not None:
        touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
        stored = table.where(F.col("bucket").isin(touched)).select(key)
        rows = rows.join(stored, key, "left_anti")
    append(stage(rows), path, ["bucket"])


def replace_slices(spark: SparkSession, path: str, new_rows: DataFrame,
                   slice_keys: DataFrame, partition_by) -> None:
    """Replace every stored row matching ``slice_keys`` (an equality on key columns).

    Rows whose key columns are NULL never match and stay.  The surviving rows
    of each touched partition are rewritten together with the new rows.  An
    empty set of keys is refused rather than read as "replace everything".
    """
    keys = list(slice_keys.columns)
    if not keys:
        raise ValueError("replace predicate has no columns")
    table = read_table(spark, path)
    if table is None:
        overwrite_partitions(new_rows, path, partition_by)
        return
    new_rows = new_rows.select(*table.columns)
    # Matching rows can only sit in the slices' own partitions when the keys
    # name the partition columns; otherwise every partition is searched.
    scope = (in_partitions(table, slice_keys, partition_by)
             if set(partition_by) <= set(keys) else table)
    hit = scope.join(slice_keys.distinct(), keys, "left_semi")
    touched_parts = stage(hit.select(*partition_by)
                          .unionByName(new_rows.select(*partition_by)).distinct())
    survivors = in_partitions(table, touched_parts, partition_by) \
        .join(slice_keys.distinct(), keys, "left_anti")
    content = stage(survivors.unionByName(new_rows))
    overwrite_partitions(content, path, partition_by)
    emptied = stage(touched_parts.join(content.select(*partition_by).distinct(),
                                       list(partition_by), "left_anti"))
    if emptied.isEmpty():
        return
    empty = table.limit(0).drop(*partition_by)
    for row in emptied.toLocalIterator():
        part = "/".join(f"{c}={row[c]}" for c in partition_by)
        empty.write.mode("overwrite").parquet(f"{path}/{part}")


def merge_versions(spark: SparkSession, path: str, versions: DataFrame, keys, order_cols, columns) -> tuple[int, int]:
    """Merge row versions into the table at ``path``; returns how many keys are new and how many rows changed.

    The table keeps, per key, the version with the largest ``order_cols`` and the time it
    was written, so a repeated or late batch never replaces a newer version.  A row
    counts as changed when one of ``columns`` differs (two NULLs are equal).  The table is
    partitioned by the month of ``reg_date``, and only months with a change are written.
    """
    from tickframe.sources.candles import latest_versions

    month = "reg_month"
    keep = list(dict.fromkeys([*columns, *order_cols, month]))
    key = F.struct(*keys).alias("_key")  # as a struct, keys with NULL parts match too
    version, values = F.struct(*order_cols), F.struct(*[c for c in columns if c not in keys])
    newest = latest_versions(versions.withColumn(month, F.trunc("reg_date", "month")), [*keys, month], order_cols,
                             [c for c in keep if c not in (*keys, month)])

    def counted(rows: DataFrame, new: Column, changed: Column) -> tuple[DataFrame, dict]:
        """``rows`` written once; their months and counts are taken on the way, not by reading them again."""
        seen = Observation()
        rows = written(rows.observe(seen, F.collect_set(F.struct(month)).alias("months"),
                                    F.count_if(new).alias("new"), F.count_if(changed).alias("changed")))
        return rows, seen.get

    batch, found = counted(newest.select(*keep, run_stamp().alias("update_dt"), key), F.lit(True), F.lit(False))
    if not found["months"]:
        return 0, 0
    table = read_table(spark, path)
    rows = batch
    if table is not None:
        # The semi join leaves at most the batch's keys, so a small batch shuffles no stored rows.
        stored = in_partitions(table, found["months"], [month]).select(key, version.alias("_version"), values.alias("_old")) \
            .join(batch.select("_key"), "_key", "left_semi")
        new = F.col("_version").isNull()
        changes = batch.join(stored, "_key", "left").where(new | (version > F.col("_version"))).select(
            *batch.columns, new.alias("_new"), (~new & ~F.col("_old").eqNullSafe(values)).alias("_changed"))
        changes, found = counted(changes, F.col("_new"), F.col("_changed"))
        kept = in_partitions(table, found["months"], [month]).select(*keep, "update_dt", key) \
            .join(changes.where("not _new").select("_key"), "_key", "left_anti")
        rows = kept.unionByName(changes.select(*kept.columns))
    if found["months"]:
        # Old months are replaced when the write commits, after they have been read.
        rows.drop("_key").hint("rebalance", month).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(month).parquet(path)
    return found["new"], found["changed"]


def merge_latest(spark: SparkSession, path: str, rows: DataFrame, keys, order_cols,
                 partition_by) -> None:
    """Merge rows into a table that keeps, per key, the row with the largest ``order_cols``.

    The table stores the order columns alongside the payload, so late or
    replayed rows resolve the same way whatever their arrival order: only the
    partitions the rows touch are reduced again and overwritten.
    """
    from tickframe.sources.candles import latest_versions

    cols = list(rows.columns)
    table = read_table(spark, path)
    if table is not None:
        rows = in_partitions(table, rows, partition_by).select(*cols).unionByName(rows)
    payload = [c for c in cols if c not in keys]
    merged = latest_versions(rows, list(keys), list(order_cols), payload).select(*cols)
    overwrite_partitions(stage(merged), path, partition_by)
