"""Change data capture (CDC) for the chunk table: build the change feed, apply it and monitor its delivery lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from askloom.functions.clock import SECOND, micros_between, sum_durations, utc_day
from askloom.operators.chunks import CHUNK_COLUMNS, CHUNK_KEY, deduplicate_chunks
from askloom.operators.requests import deduplicate_requests, hit_keys
from askloom.operators.skew import KeySet, max_as_of
from askloom.session import materialize


def change_order() -> Column:
    """Return a sort key that orders changes from oldest to newest."""
    return F.struct("commit_version", "change_id")


def change_feed(
    old_chunks: DataFrame, new_chunks: DataFrame, version: int
) -> DataFrame:
    """Diff the valid rows of two chunk table snapshots into inserts, updates and deletes.

    Rows are compared by digest, so only the new snapshot's text is shuffled.
    """
    fingerprint = F.struct("text_digest", "source")
    before, after = F.col("before"), F.col("after")
    change_type = (
        F.when(before.isNull(), "insert")
        .when(after.isNull(), "delete")
        .otherwise("update")
    )
    return (
        deduplicate_chunks(old_chunks)
        .select(CHUNK_KEY, fingerprint.alias("before"))
        .join(
            deduplicate_chunks(new_chunks).withColumn("after", fingerprint),
            CHUNK_KEY,
            "full",
        )
        .filter(~before.eqNullSafe(after))
        .select(CHUNK_KEY, change_type.alias("change_type"), "page_content", "source")
        .withColumn("commit_version", F.lit(version).cast("bigint"))
        .withColumn("change_id", F.xxhash64("commit_version", CHUNK_KEY))
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per key, with a ``deleted`` flag in place of ``change_type``. Null keys are ignored."""
    change = F.struct(
        "commit_version",
        "change_id",
        (F.col("change_type") == "delete").alias("deleted"),
        "page_content",
        "source",
    )
    return (
        changes.filter(F.col(CHUNK_KEY).isNotNull())
        .groupBy(CHUNK_KEY)
        .agg(F.max_by(change, change_order()).alias("change"))
        .select(CHUNK_KEY, "change.*")
    )


def apply_changes(chunks: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge upserts and deletes into a chunk table. Unchanged rows are kept with a null ``commit_version``."""
    unchanged = KeySet.of(changes.select(CHUNK_KEY).distinct()).exclude(
        chunks.select(*CHUNK_COLUMNS)
    )
    upserts = (
        latest_changes(changes)
        .filter(~F.col("deleted"))
        .select(*CHUNK_COLUMNS, "commit_version")
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def summarize_delivery_lag(changes: DataFrame) -> DataFrame:
    """Aggregate change counts, replays, out-of-order deliveries and delivery lag by day and change type."""
    deliveries = changes.withColumnRenamed("delivered_at", "at")
    delivery_counts = deliveries.groupBy(
        "change_id", CHUNK_KEY, "commit_version", "change_type", "committed_at", "at"
    ).count()
    versions = deliveries.withColumnRenamed("commit_version", "newest_delivered")
    lag = micros_between("committed_at", "at")
    return (
        max_as_of(
            materialize(delivery_counts),
            versions,
            CHUNK_KEY,
            "newest_delivered",
            inclusive=False,
            spread_by="change_id",
        )
        .groupBy(utc_day("committed_at").alias("day"), "change_type")
        .agg(
            F.count("*").alias("n_changes"),
            F.sum(F.col("count") - 1).alias("n_replays"),
            F.count_if(F.col("newest_delivered") > F.col("commit_version")).alias(
                "n_overtaken"
            ),
            (sum_durations(lag, SECOND) / F.count("*")).alias("mean_lag_s"),
            (F.max(lag) / SECOND).alias("max_lag_s"),
        )
    )


def find_stale_hits(request_log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return hits whose chunk was ``deleted`` or had an undelivered change (``edit_pending``) as of the request time."""
    commits = changes.select(
        F.col(CHUNK_KEY).alias("chunk_id"),
        F.col("committed_at").alias("at"),
        F.struct(
            "commit_version", "change_id", "change_type", "committed_at", "delivered_at"
        ).alias("newest"),
    )
    requests = materialize(
        deduplicate_requests(request_log, F.col("requested_at").alias("at"), hit_keys())
    )
    hits = requests.select(
        "request_id", "at", F.explode(F.array_distinct("chunk_ids")).alias("chunk_id")
    )
    matched = max_as_of(
        hits, commits, "chunk_id", "newest", inclusive=True, spread_by="request_id"
    )
    stale_reason = F.when(F.col("newest.change_type") == "delete", "deleted").when(
        F.col("newest.delivered_at") > F.col("at"), "edit_pending"
    )
    return matched.filter(stale_reason.isNotNull()).select(
        "request_id",
        "chunk_id",
        "newest.change_id",
        stale_reason.alias("problem"),
        (micros_between("newest.committed_at", "at") / SECOND).alias("age_s"),
    )
