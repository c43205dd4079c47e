"""Tables kept as Parquet folders and registered in the session catalog.

There is no transaction log here, so an upsert is computed as a DataFrame and
written back.  On a partitioned table only the partitions the batch touches are
read and rewritten (dynamic partition overwrite); an unpartitioned table's
merged rows are first checkpointed to the shared checkpoint folder, so the
overwrite never reads files it is replacing.  A table has a single writer at a
time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from pedalflow.session import checkpoint_dir, warehouse_dir


class MergeConflictError(RuntimeError):
    """Several source rows match one stored row, so an upsert cannot decide."""


def table_location(spark: SparkSession, name: str, root: str | None = None) -> str:
    """Folder of table ``name``: under ``root`` when given, else under the warehouse."""
    base = root.rstrip("/") if root else warehouse_dir(spark)
    return f"{base}/{name}"


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def register(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
             partitioned: bool = False) -> DataFrame:
    """Names a stored table for SQL use (``CREATE TABLE ... USING fmt LOCATION path``).

    A name that stands for another location or other columns is given anew; that
    changes the catalog only, no files.
    """
    if spark.catalog.tableExists(name):
        spark.catalog.refreshTable(name)
        stored = {f.name: f.dataType for f in spark.read.format(fmt).load(path).schema.fields}
        known = {f.name: f.dataType for f in spark.table(name).schema.fields}
        place = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
        if stored == known and _plain(place) == _plain(path):
            if partitioned:
                spark.catalog.recoverPartitions(name)
            return spark.table(name)
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt)
    if partitioned:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def _plain(path: str) -> str:
    """A path without the scheme of the local file system, for comparing."""
    return "/" + path.removeprefix("file:").strip("/")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Names a query result for SQL use, as a session view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, name: str, root: str | None = None,
                  partition_by: Sequence[str] = (), fmt: str = "parquet",
                  reads_target: bool = False) -> DataFrame:
    """Full overwrite of table ``name`` with ``df``; returns the stored table.

    Set ``reads_target`` when ``df`` is computed from the table it replaces: it
    is then checkpointed to the shared checkpoint folder before the overwrite.
    """
    spark = df.sparkSession
    path = table_location(spark, name, root)
    if reads_target and spark.catalog.tableExists(name):
        checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    if partition_by:
        df = _rebalance(df, partition_by)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return register(spark, name, path, fmt, partitioned=bool(partition_by))


def _rebalance(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Groups rows by output partition before a partitioned write, so each task
    writes few files; adaptive execution splits hot partitions and merges small ones."""
    return df.hint("rebalance", *partition_by)


def _key_condition(t: DataFrame, s: DataFrame, keys: Sequence[str],
                   null_safe_keys: Sequence[str]) -> Column:
    parts = []
    for k in keys:
        parts.append(t[k].eqNullSafe(s[k]) if k in null_safe_keys else (t[k] == s[k]))
    return reduce(lambda a, b: a & b, parts)


def check_single_match(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       null_safe_keys: Sequence[str] = ()) -> None:
    """Raises ``MergeConflictError`` when two source rows match one target row.

    Only keys repeated in the source can conflict; they are usually few, so
    the join with the target runs on a small side.  (``upsert_table`` does the
    same check inside its write; this one suits a merge that is not written.)
    """
    plain = [k for k in keys if k not in null_safe_keys]
    repeated = source.groupBy(*keys).count().where(F.col("count") > 1)
    for k in plain:
        repeated = repeated.where(F.col(k).isNotNull())
    repeated = repeated.drop("count").cache()
    try:
        if repeated.limit(1).count() == 0:
            return
        t = target.select(*keys)
        hits = t.join(repeated, _key_condition(t, repeated, keys, null_safe_keys), "left_semi").limit(1).collect()
        if hits:
            raise MergeConflictError(f"several source rows match the stored row with key {hits[0].asDict()}")
    finally:
        repeated.unpersist()


#: Text of the error a merge raises on a stored row that two batch rows match.
CONFLICT_MESSAGE = "several batch rows match the stored row with key "


def _conflict(key: Column) -> Column:
    return F.raise_error(F.concat(F.lit(CONFLICT_MESSAGE), F.to_json(key)))


def _can_match(keys: Sequence[str], null_safe_keys: Sequence[str]) -> Column:
    """Whether a row has no NULL in a plainly compared key; one that has matches nothing."""
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys if k not in null_safe_keys], F.lit(True))


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str],
               null_safe_keys: Sequence[str] = (), fail_on_conflict: bool = False) -> DataFrame:
    """The rows of ``target`` after MERGE with ``source`` on ``keys``.

    Matched target rows take all source values (every duplicate of a matched
    target row is updated), unmatched source rows are inserted, nothing is
    deleted.  Keys listed in ``null_safe_keys`` compare NULL as equal to NULL;
    the others never match a NULL.  One full outer join, shuffled on the keys.

    With ``fail_on_conflict`` every batch row carries how many batch rows share
    its key (a window on the key, whose shuffle the join reuses), and a stored
    row matched by such a repeated key raises ``CONFLICT_MESSAGE`` while the
    rows are computed, so a write of them fails before it commits.
    """
    columns = target.columns
    source = source.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields])
    # Rows that match nothing stay out of the join, where they would all meet in one task.
    can_match = _can_match(keys, null_safe_keys)
    loose = target.where(~can_match).unionByName(source.where(~can_match))
    t = target.where(can_match).withColumn("_in_target", F.lit(True)).alias("t")
    s = source.where(can_match).withColumn("_in_source", F.lit(True))
    if fail_on_conflict:
        s = s.withColumn("_batch_matches", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    s = s.alias("s")
    joined = t.join(s, _key_condition(t, s, keys, null_safe_keys), "full_outer")
    from_source = F.col("s._in_source").isNotNull()
    out = [F.when(from_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")) for c in columns]
    if fail_on_conflict:
        conflict = F.col("t._in_target").isNotNull() & (F.col("s._batch_matches") > 1)
        out[0] = F.when(conflict, _conflict(F.struct(*[F.col(f"t.{k}").alias(k) for k in keys]))).otherwise(out[0])
    return joined.select(*[c.alias(name) for c, name in zip(out, columns)]).unionByName(loose)


def merge_batches(target: DataFrame, source: DataFrame, batch_column: str, keys: Sequence[str],
                  null_safe_keys: Sequence[str] = ()) -> DataFrame:
    """The rows of ``target`` after a MERGE with each batch of ``source``, in ascending order of ``batch_column``.

    The same rows as ``merge_rows`` batch by batch, from one shuffle on the keys.  All rows
    of a key stand together in the order they arrived: those that came first decide how
    many are stored, the last batch gives their values.  A later batch that holds
    the key twice raises ``CONFLICT_MESSAGE`` while the rows are computed.
    """
    columns = target.columns
    source = source.select(*[F.col(f.name).cast(f.dataType) for f in target.schema.fields], F.col(batch_column).alias("_batch"))
    # Stored rows have no batch, and NULL sorts first.
    rows = target.withColumn("_batch", F.lit(None).cast(source.schema["_batch"].dataType)).unionByName(source)
    can_match = _can_match(keys, null_safe_keys)
    key = Window.partitionBy(*keys)
    met = (rows.where(can_match)
           .withColumn("_turn", F.dense_rank().over(key.orderBy("_batch")))
           .withColumn("_in_batch", F.count(F.lit(1)).over(Window.partitionBy(*keys, "_batch")))
           .withColumns({"_last": F.max("_turn").over(key),
                         "_stored": F.count_if(F.col("_turn") == 1).over(key),
                         "_matches": F.max(F.when(F.col("_turn") > 1, F.col("_in_batch"))).over(key)})
           .where(F.col("_turn") == F.col("_last")))
    copies = F.when(F.col("_last") > 1, F.col("_stored")).otherwise(1).cast("int")
    out = [F.col(c) for c in columns]
    out[0] = F.when(F.col("_matches") > 1, _conflict(F.struct(*keys))).otherwise(out[0]).alias(columns[0])
    merged = met.withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies))).select(*out)
    return merged.unionByName(rows.where(~can_match).select(*columns))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           null_safe_keys: Sequence[str] = ()) -> DataFrame:
    """``merge_rows`` after checking that no target row has two source matches."""
    check_single_match(target, source, keys, null_safe_keys)
    return merge_rows(target, source, keys, null_safe_keys)


#: What an upsert needs to know about a batch before it merges: the partition
#: values it touches, and whether a key that can match a stored row repeats.
BatchProfile = tuple[list[tuple], bool]


def batch_profile(source: DataFrame, keys: Sequence[str], null_safe_keys: Sequence[str] = (),
                  partition_by: Sequence[str] = ()) -> BatchProfile:
    """One aggregation over a batch: the partitions it touches, and whether a key
    that can match a stored row occurs more than once in it.

    Keys are counted with a partial aggregation, then folded to one small row per
    partition, so only those rows reach the driver.
    """
    extra = [c for c in partition_by if c not in keys]
    per_key = source.groupBy(*keys, *extra).agg(
        F.count(F.lit(1)).alias("_n"), F.first(_can_match(keys, null_safe_keys)).alias("_can_match"))
    repeat = ((F.col("_n") > 1) & F.col("_can_match")).cast("int")
    rows = per_key.groupBy(*partition_by).agg(F.max(repeat).alias("_repeat")).collect()
    return [tuple(r[c] for c in partition_by) for r in rows], any(r["_repeat"] == 1 for r in rows)


def _partition_filter(partition_by: Sequence[str], values: list[tuple]) -> Column:
    """Whether a row lies in one of the partitions; lists of values keep the expression flat for many of them."""
    column, rest = F.col(partition_by[0]), partition_by[1:]
    if not rest:
        cond = column.isin([v for v, in values if v is not None])
        return cond | column.isNull() if (None,) in values else cond
    below: dict[object, list[tuple]] = {}
    for first, *others in values:
        below.setdefault(first, []).append(tuple(others))
    return reduce(lambda a, b: a | b, [(column.isNull() if first is None else column == F.lit(first)) & _partition_filter(rest, others)
                                       for first, others in below.items()], F.lit(False))


def upsert_table(source: DataFrame, name: str, keys: Sequence[str],
                 null_safe_keys: Sequence[str] = (), partition_by: Sequence[str] = (),
                 root: str | None = None, profile: BatchProfile | None = None,
                 batch_column: str | None = None) -> DataFrame:
    """Creates table ``name`` from ``source``, or upserts ``source`` into it.

    With ``partition_by`` the key must determine the partition: only the
    partitions present in ``source`` are read, merged and rewritten, and all
    others stay as they are.  On a conflict nothing is written.  A caller that
    knows the batch's ``profile`` passes it; otherwise it is computed here.  With
    ``batch_column`` the table must exist, and ``source`` holds several batches, which are
    upserted in ascending order by one write (see ``merge_batches``).
    """
    spark = source.sparkSession
    if not spark.catalog.tableExists(name):
        return replace_table(source, name, root, partition_by)
    path = table_location(spark, name, root)
    target = spark.table(name)
    touched, repeats = profile if profile is not None else batch_profile(
        source, keys, null_safe_keys, partition_by)
    if partition_by:
        target = target.where(_partition_filter(partition_by, touched))
    if batch_column:
        merged = merge_batches(target, source, batch_column, keys, null_safe_keys)
    else:
        # Only a key repeated in the batch can match one stored row twice; then the
        # merge itself checks every match and fails the write before it commits.
        merged = merge_rows(target, source, keys, null_safe_keys, fail_on_conflict=repeats)
    try:
        if partition_by:
            # Dynamic partition overwrite writes every task's output to a staging
            # folder and swaps the touched partitions in only at job commit, after
            # all reads of the old files are done, so no checkpoint is needed.
            writer = (_rebalance(merged, partition_by).write.mode("overwrite").format("parquet")
                      .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by))
        else:
            # A plain overwrite deletes the folder first, so the merged rows are cut
            # from the files they were read from.
            checkpoint_dir(spark)
            writer = merged.checkpoint(eager=True).write.mode("overwrite").format("parquet")
        writer.save(path)
    except Exception as exc:
        text = str(exc)
        if CONFLICT_MESSAGE not in text:
            raise
        key = text.split(CONFLICT_MESSAGE, 1)[1].split("\n", 1)[0].split(" SQLSTATE", 1)[0]
        raise MergeConflictError(f"{CONFLICT_MESSAGE.strip()} {key}") from None
    spark.catalog.refreshTable(name)
    if partition_by:
        _add_partitions(spark, name, partition_by, touched)
    return spark.table(name)


def _add_partitions(spark: SparkSession, name: str, partition_by: Sequence[str], touched: list[tuple]) -> None:
    """Makes the catalog know the partitions that a batch added, without listing all others."""
    shown = {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    label = lambda row: "/".join(f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(partition_by, row))
    new = [row for row in touched if label(row) not in shown]
    if any(v is None for row in new for v in row):  # can't be named in SQL
        spark.catalog.recoverPartitions(name)
    elif new:
        specs = " ".join("PARTITION (" + ", ".join(f"`{c}` = '{v}'" for c, v in zip(partition_by, row)) + ")" for row in new)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {specs}")


def append_table(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> None:
    """Appends ``df`` as Parquet under ``root`` (rerunning adds the rows again)."""
    if partition_by:
        df = _rebalance(df, partition_by)
    writer = df.write.mode("append").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(root)


def write_noting(rows: DataFrame, column: str, path: str, mode: str = "error") -> list:
    """Writes ``rows`` as Parquet to ``path``, partitioned by ``column``, and returns the values of that column, NULL included.

    The values (one for each partition) are noted while the rows are written, which saves
    a scan.  Mode ``overwrite`` leaves the partitions that ``rows`` doesn't hold as they are.
    """
    seen = Observation()
    (_rebalance(rows, [column]).observe(seen, F.collect_set(F.struct(column)).alias("values")).write.mode(mode)
     .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path))
    return [value for value, in seen.get["values"]]
