"""Current state of the grant and membership feeds, maintained by Structured Streaming.

Each feed is read as a file stream.  A streaming aggregation keyed by the
row's identity keeps, in the state store, the greatest version seen so far
(``max`` over a struct whose leading fields are the ordering), so

* rows may arrive in any order and in any batches: a late, older version
  never beats a newer one, and exact duplicates or a replayed file change
  nothing, because ``max`` is idempotent and order-insensitive;
* in update mode each micro-batch emits only the keys whose version changed,
  and ``foreachBatch`` upserts them into the current-state table by writing a
  folder named after the batch id.  A batch replayed after a failure rewrites
  the same folder, so the table never double counts;
* the checkpoint folder holds offsets and state, so a stopped query restarts
  where it left off.

Reading the current-state table takes, per key, the greatest version among
the batch folders, which is the last one emitted for that key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veil.operators.grants import live_role_grants
from veil.operators.ingest import GRANT_KEY, current_grants, grants_at
from veil.sources.store import new_run_dir, write_and_reread

MEMBER_KEY = ["group_id", "member_id"]
GRANT_OUT = GRANT_KEY + ["subject_type", "rec_modified_time", "is_deleted"]


def _deleted_first(flag: Column) -> Column:
    """Tie-break rank: true before false before NULL."""
    return F.when(flag, F.lit(2)).when(~flag, F.lit(1)).otherwise(F.lit(0))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jpath).isDirectory()


def read_feed(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The parquet data at ``path`` as a stream, schema taken from the files.

    A folder or glob is streamed as it is (files added later are picked up); a
    single file is streamed as the only match of its name inside its folder.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if any(ch in path for ch in "*?[{") or _is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder or "/")


def _run_upsert(updates: DataFrame, table_dir: str, checkpoint_dir: str, on_batch=None) -> None:
    """Run ``updates`` (update mode) until the input is exhausted, one folder per micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(batch_id)

    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _read_table(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(table_dir)
    except Exception as exc:
        # no batch written yet: the table is empty
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def grant_updates(feed: DataFrame) -> DataFrame:
    """Streaming latest version per grant key (all columns), with the same ordering as the batch upsert."""
    return current_grants(feed)


def _subfolders(spark: SparkSession, folder: str, prefix: str) -> list[int]:
    """The numbers N of sub-folders named ``<prefix>N`` (a listing of one small folder)."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    found = []
    for st in fs.listStatus(jpath):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(prefix) and name[len(prefix):].isdigit():
            found.append(int(name[len(prefix):]))
    return found


def _state_rows(spark: SparkSession, run: str, schema) -> DataFrame:
    """The current version of each key, all columns: the latest snapshot and the batch folders written after it.

    A snapshot and a batch folder hold a key once, so only several of them are folded.
    """
    snaps = _subfolders(spark, f"{run}/snapshots", "upto=")
    upto = max(snaps, default=-1)
    folders = [f"{run}/current/batch_id={n}" for n in sorted(_subfolders(spark, f"{run}/current", "batch_id=")) if n > upto]
    if snaps:
        folders.append(f"{run}/snapshots/upto={upto}")
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*folders)
    return rows if len(folders) == 1 else current_grants(rows)


def current_grant_state(spark: SparkSession, run: str, schema) -> DataFrame:
    """The current grant state of a streaming run folder."""
    return _state_rows(spark, run, schema).select(*GRANT_OUT)


def compact_grant_state(spark: SparkSession, run: str, schema) -> int | None:
    """Fold all versions written so far into a new snapshot folder ``snapshots/upto=N``; return N.

    Nothing is removed: later reads start from the newest snapshot and add
    only the batch folders after it.  Compacting again with no new batch
    writes nothing.
    """
    batches = _subfolders(spark, f"{run}/current", "batch_id=")
    if not batches:
        return None
    last = max(batches)
    if last in _subfolders(spark, f"{run}/snapshots", "upto="):
        return last
    # a batch written meanwhile may be folded in too; reading it again later changes nothing
    _state_rows(spark, run, schema).select(*schema.fieldNames()).write.mode("errorifexists").parquet(f"{run}/snapshots/upto={last}")
    return last


def _grant_schema(spark: SparkSession, feed_path: str):
    """Schema of the stored current-state rows: every feed column, key columns first."""
    return current_grants(spark.read.parquet(feed_path)).schema


def grant_change_stream(
    spark: SparkSession, source: str, run_id: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the grant feed into its current-state table and return that table.

    ``source`` is a folder holding ``subject_grants.parquet``; with the same
    ``run_id`` a later call resumes from the saved progress.
    """
    path = f"{source.rstrip('/')}/subject_grants.parquet"
    return grant_change_stream_at(spark, path, run_id, files_per_batch)


def grant_change_stream_at(
    spark, path: str, run_id: str | None = None, files_per_batch: int | None = None, compact: bool = True
):
    """Stream the feed at ``path`` into a run's current-state table, compact it, and return the current state."""
    run = new_run_dir(spark, "grant_change_stream", run_id)
    updates = grant_updates(read_feed(spark, path, files_per_batch))
    _run_upsert(updates, f"{run}/current", f"{run}/checkpoint")
    schema = _grant_schema(spark, path)
    if compact:
        compact_grant_state(spark, run, schema)
    return current_grant_state(spark, run, schema)


def grant_state_changes(
    spark: SparkSession,
    source: str,
    before: dt.datetime = dt.datetime(2026, 1, 1),
    after: dt.datetime = dt.datetime(2026, 10, 1),
    run_id: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """The grant keys whose current version changed between two instants, from the grant feed read as a stream.

    The state store keeps each key's current version at both instants, so rows may arrive in any order and more than once.
    Both snapshots are written below the run's folder, as ``before`` and ``after``.
    """
    if before > after:
        raise ValueError("the first instant must not be after the second")
    path = f"{source.rstrip('/')}/subject_grants.parquet"
    run = new_run_dir(spark, "grant_state_changes", run_id)
    instants = {"before": before, "after": after}
    schema = grants_at(spark.read.parquet(path), instants).schema
    _run_upsert(grants_at(read_feed(spark, path, files_per_batch), instants), f"{run}/versions", f"{run}/checkpoint")
    versions = _read_table(spark, f"{run}/versions", schema)
    # A batch holds a key once. Versions only grow, so the greatest of several batches is the last one.
    if len(_subfolders(spark, f"{run}/versions", "batch_id=")) > 1:
        versions = versions.groupBy(*GRANT_KEY).agg(*[F.max(name).alias(name) for name in instants])
        versions = write_and_reread(versions, f"{run}/final")
    for name in instants:
        snapshot = versions.filter(F.col(name).isNotNull()).select(*GRANT_KEY, f"{name}.*").drop("__d")
        write_and_reread(snapshot, f"{run}/{name}")
    old, new = (F.coalesce(F.col(f"{name}.is_deleted"), F.lit(False)) for name in instants)
    change = (
        F.when(F.col("before").isNull(), "added").when(new & ~old, "deleted").when(old & ~new, "restored").otherwise("updated")
    )
    return versions.filter(F.col("after.rec_modified_time") > F.lit(before).cast("timestamp_ntz")).select(
        *GRANT_KEY,
        change.alias("change"),
        F.col("before.rec_modified_time").alias("old_modified"),
        F.col("after.rec_modified_time").alias("new_modified"),
        F.col("before.is_deleted").alias("old_deleted"),
        F.col("after.is_deleted").alias("new_deleted"),
    )


def live_counts(state: DataFrame, role_grants: DataFrame) -> DataFrame:
    """Count rows of the current state that are not deleted and whose grant is live, per type and subject kind."""
    live = state.filter(F.col("is_deleted").eqNullSafe(False))
    return (
        live.join(live_role_grants(role_grants).select("grant_id").distinct(), "grant_id", "left_semi")
        .groupBy("object_type", "subject_type")
        .agg(F.count(F.lit(1)).alias("live"))
    )


def live_grant_counts_stream(
    spark: SparkSession, source: str, run_id: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the grant feed and keep running counts of live current grants per type and subject kind.

    The state store keeps the current version of every grant key. A batch
    stores the versions that it touched. Those that are live (not deleted,
    grant live in the static role grants) are added to the previous batch's
    totals, and the live ones that they replace, found in the earlier
    batches, are taken off. The totals are stored under the batch's id, and a
    replayed batch recomputes the same totals from the same predecessor.
    """
    root = source.rstrip("/")
    run = new_run_dir(spark, "live_grant_counts_stream", run_id)
    role_grants = spark.read.parquet(f"{root}/role_grants.parquet")
    feed = read_feed(spark, f"{root}/subject_grants.parquet", files_per_batch)
    updates = current_grants(feed).select(*GRANT_KEY, "subject_type", "is_deleted")
    stored = updates.withColumn("batch_id", F.lit(None).cast("int")).schema
    counts_schema = "object_type string, subject_type string, live bigint"
    key = ["object_type", "subject_type"]

    def add_batch(batch_id: int) -> None:
        versions = spark.read.schema(stored).parquet(f"{run}/versions")
        new = versions.filter(F.col("batch_id") == batch_id)
        after = live_counts(new, role_grants)
        if batch_id > 0:
            touched = new.select(*[F.col(c).alias(f"new_{c}") for c in GRANT_KEY])
            same_key = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in GRANT_KEY]
            replaced = (
                versions.filter(F.col("batch_id") < batch_id)
                .join(touched, same_key, "left_semi")
                .groupBy(*GRANT_KEY)
                .agg(F.max_by(F.struct("subject_type", "is_deleted"), "batch_id").alias("version"))
                .select(*GRANT_KEY, "version.*")
            )
            gone = live_counts(replaced, role_grants).withColumn("live", -F.col("live"))
            # a batch always stores its totals, so a missing folder is an error and never counts as zero
            before = spark.read.schema(counts_schema).parquet(f"{run}/counts/batch_id={batch_id - 1}")
            after = before.unionByName(after).unionByName(gone).groupBy(*key).agg(F.sum("live").alias("live"))
        after.filter(F.col("live") != 0).write.mode("overwrite").parquet(f"{run}/counts/batch_id={batch_id}")

    _run_upsert(updates, f"{run}/versions", f"{run}/checkpoint", add_batch)
    counts = _read_table(spark, f"{run}/counts", counts_schema + ", batch_id int")
    last = counts.agg(F.max("batch_id")).first()[0]
    if last is None:
        return spark.createDataFrame([], counts_schema)
    return counts.filter(F.col("batch_id") == last).select(*key, "live")


def membership_updates(feed: DataFrame) -> DataFrame:
    latest = F.max(
        F.struct(
            F.col("event_time").alias("event_time"),
            _deleted_first(F.col("is_deleted")).alias("__d"),
            F.col("is_deleted").alias("is_deleted"),
        )
    ).alias("v")
    return feed.groupBy(*MEMBER_KEY).agg(latest).select(*MEMBER_KEY, "v.event_time", "v.is_deleted")


def live_membership_state(spark: SparkSession, table_dir: str) -> DataFrame:
    schema = "group_id string, member_id string, event_time timestamp_ntz, is_deleted boolean"
    state = membership_updates(_read_table(spark, table_dir, schema))
    return state.filter(F.col("is_deleted").eqNullSafe(False)).select(*MEMBER_KEY, "event_time")


def membership_change_stream(
    spark: SparkSession, source: str, run_id: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the membership feed into its latest state; return the live memberships."""
    path = f"{source.rstrip('/')}/group_members.parquet"
    run = new_run_dir(spark, "membership_change_stream", run_id)
    updates = membership_updates(read_feed(spark, path, files_per_batch))
    _run_upsert(updates, f"{run}/current", f"{run}/checkpoint")
    return live_membership_state(spark, f"{run}/current")


# Reference SQL (DuckDB): the final state the streams must reach, computed in one batch.
_CURRENT_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
      PARTITION BY grant_id, entity_id, subject_id, object_type
      ORDER BY rec_modified_time DESC, event_time DESC,
               CASE WHEN is_deleted THEN 2 WHEN NOT is_deleted THEN 1 ELSE 0 END DESC,
               policy_id DESC NULLS LAST, entity_org_id DESC NULLS LAST, subject_type DESC NULLS LAST,
               update_dt DESC NULLS LAST, tenant_hash DESC NULLS LAST) AS rn
  FROM subject_grants) WHERE rn = 1
"""

GRANT_CHANGE_STREAM_SQL = f"""
SELECT grant_id, entity_id, subject_id, object_type, subject_type, rec_modified_time, is_deleted
FROM ({_CURRENT_SQL})
"""

LIVE_GRANT_COUNTS_STREAM_SQL = f"""
SELECT object_type, subject_type, count(*) AS live FROM ({_CURRENT_SQL})
WHERE is_deleted = false
  AND grant_id IN (SELECT grant_id FROM role_grants WHERE is_active = true AND is_deleted = false)
GROUP BY object_type, subject_type
"""

MEMBERSHIP_CHANGE_STREAM_SQL = """
SELECT group_id, member_id, event_time FROM (
  SELECT *, row_number() OVER (
      PARTITION BY group_id, member_id
      ORDER BY event_time DESC, CASE WHEN is_deleted THEN 2 WHEN NOT is_deleted THEN 1 ELSE 0 END DESC) AS rn
  FROM group_members) WHERE rn = 1 AND is_deleted = false
"""

_AT_SQL = _CURRENT_SQL.replace("FROM subject_grants)", "FROM subject_grants WHERE rec_modified_time <= TIMESTAMP '{0}')")

GRANT_STATE_CHANGES_SQL = f"""
SELECT b.grant_id, b.entity_id, b.subject_id, b.object_type,
  CASE WHEN a.grant_id IS NULL THEN 'added' WHEN b.is_deleted AND a.is_deleted IS NOT TRUE THEN 'deleted'
       WHEN a.is_deleted AND b.is_deleted IS NOT TRUE THEN 'restored' ELSE 'updated' END AS change,
  a.rec_modified_time AS old_modified, b.rec_modified_time AS new_modified, a.is_deleted AS old_deleted, b.is_deleted AS new_deleted
FROM ({_AT_SQL.format("2026-10-01")}) b LEFT JOIN ({_AT_SQL.format("2026-01-01")}) a
  ON a.grant_id = b.grant_id AND a.entity_id = b.entity_id AND a.subject_id = b.subject_id AND a.object_type = b.object_type
WHERE a.grant_id IS NULL OR b.rec_modified_time > a.rec_modified_time
"""
