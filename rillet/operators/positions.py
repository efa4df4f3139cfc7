"""Consumer-group positions and resuming a group where it stopped.

A group's position on a partition is the offset of its latest commit (the
one with the greatest commit time), even when that offset went back after a
reset. Committed positions are kept in a table with one row for each group, topic
and partition. A commit replaces the rows it is newer than, in one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet import schemas
from rillet.functions import codec
from rillet.operators.messages import distinct_messages
from rillet.sources import parts

POSITION_KEY = ["group_id", "topic", "partition"]
POSITION_COLUMNS = POSITION_KEY + ["offset", "commit_time"]

# Positions have one row per partition of the group's topics, so a few
# hundred thousand rows is far above any real partition count; above it the
# join falls back to a shuffle join with adaptive skew handling.
BROADCAST_MAX_ROWS = 200_000


def latest_commits(commits: DataFrame) -> DataFrame:
    """Current position per group, topic and partition from a commit log.

    ``max_by`` is a declarative aggregate, so it runs partially in every task
    before the shuffle; repeated copies of a commit carry the same time and
    offset and need no separate de-duplication.
    """
    return commits.groupBy(*POSITION_KEY).agg(
        F.max_by("offset", "commit_time").alias("offset"),
        F.max("commit_time").alias("commit_time"),
    )


def upsert_positions(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Positions after applying newer commits: the latest commit per key wins."""
    return latest_commits(current.select(*POSITION_COLUMNS)
                          .unionByName(updates.select(*POSITION_COLUMNS))).select(*POSITION_COLUMNS)


def positions_table(spark: SparkSession, positions_path: str) -> parts.PartTable:
    """The table of committed positions; the groups are dealt into 16 parts."""
    return parts.keyed_table(spark, positions_path, schemas.POSITIONS, ["group_id"], 16)


def commit_positions(new_positions: DataFrame, positions_path: str) -> None:
    """Upserts commits into a positions table; a commit that is older than the known one changes nothing."""
    table = positions_table(new_positions.sparkSession, positions_path)
    parts.upsert(table, new_positions.select(*POSITION_COLUMNS), upsert_positions)


def read_positions(spark: SparkSession, positions_path: str) -> DataFrame:
    """The current position of every group on every partition."""
    return positions_table(spark, positions_path).read()


def with_positions(spark: SparkSession, commits: DataFrame, positions_path: str) -> DataFrame:
    """A commit log together with the positions that this library has committed.

    The latest commit counts, so a group goes on where it stopped, and a later
    reset in the log still wins.
    """
    if not parts.table_exists(spark, positions_path):
        return commits
    return upsert_positions(commits, read_positions(spark, positions_path))


def _join_positions(messages: DataFrame, positions: DataFrame) -> DataFrame:
    cond = ((messages["topic"] == positions["p_topic"])
            & (messages["partition"] == positions["p_partition"])
            & (messages["offset"] >= positions["p_offset"]))
    small = positions.count() <= BROADCAST_MAX_ROWS
    side = F.broadcast(positions) if small else positions
    return messages.join(side, cond, "left_semi")


def resume_group(commits: DataFrame, envelopes: DataFrame, group_id: str) -> DataFrame:
    """Every message at or after the group's position, per partition.

    Partitions where the group never committed give no rows: a reader without
    a position starts at the end of the log. Returns ``topic, partition,
    offset, timestamp, value`` with the payload decoded as UTF-8.
    """
    positions = latest_commits(
        commits.filter(F.col("group_id") == F.lit(group_id))
    ).select(F.col("topic").alias("p_topic"),
             F.col("partition").alias("p_partition"),
             F.col("offset").alias("p_offset"))
    picked = _join_positions(envelopes, positions)
    return distinct_messages(picked, ["timestamp", "value"]).select(
        "topic", "partition", "offset", "timestamp",
        codec.decode_utf8("value").alias("value"))


def next_positions(read: DataFrame, group_id: str) -> DataFrame:
    """The commits a group makes after a read: last offset read + 1 per partition."""
    return (read.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("offset"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition",
                    "offset", F.current_timestamp().alias("commit_time")))


def positions_after(commits: DataFrame, envelopes: DataFrame, group_id: str) -> DataFrame:
    """The commits of a group that has read a log to its end, for every partition.

    They include partitions where it read nothing: one without a position gets
    the log's end, at which the group starts. A position beyond the end stays. The
    commit time is later than that of the position it replaces.
    """
    current = latest_commits(commits.filter(F.col("group_id") == group_id)).drop("group_id")
    both = current.join(log_end_offsets(envelopes), ["topic", "partition"], "full")
    later = F.greatest(F.current_timestamp(), F.col("commit_time") + F.expr("INTERVAL 1 MICROSECOND"))
    return both.select(F.lit(group_id).alias("group_id"), "topic", "partition",
                       F.greatest("offset", "log_end_offset").alias("offset"), later.alias("commit_time"))


def group_starts(commits: DataFrame, envelopes: DataFrame, group_id: str) -> DataFrame:
    """Where a group begins on every partition, ``topic, partition, offset``: at its position, else at the log's end."""
    current = latest_commits(commits.where(F.col("group_id") == group_id)).select("topic", "partition", "offset")
    return current.join(log_end_offsets(envelopes), ["topic", "partition"], "full").select(
        "topic", "partition", F.coalesce("offset", "log_end_offset").alias("offset"))


def advance(reached: DataFrame, group_id: str, positions_path: str) -> None:
    """Commits offsets (``topic, partition, offset``) that a group has reached; none moves a position back."""
    spark = reached.sparkSession

    def forward(known: DataFrame, new: DataFrame) -> DataFrame:
        return known.unionByName(new).groupBy(*POSITION_KEY).agg(
            F.max("offset").alias("offset"), F.max("commit_time").alias("commit_time"))

    now = reached.select(F.lit(group_id).alias("group_id"), "topic", "partition", "offset", F.current_timestamp().alias("commit_time"))
    parts.upsert(positions_table(spark, positions_path), now, forward)


def log_end_offsets(envelopes: DataFrame) -> DataFrame:
    """Next offset to be written per topic and partition: highest offset + 1.

    ``max`` ignores copies, so no de-duplication is needed, and it runs as a
    partial aggregate: the shuffle carries one row per task and partition.
    """
    return envelopes.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("log_end_offset"))


def consumer_lag(commits: DataFrame, envelopes: DataFrame) -> DataFrame:
    """How far every group is behind on every partition it has a position on.

    Returns ``group_id, topic, partition, committed_offset, commit_time,
    log_end_offset, lag`` with ``lag = log_end_offset - committed_offset``;
    the log end is null (and so the lag) for a partition with no messages.
    Both sides are aggregates with one row per partition (per group), so the
    join is small whichever way Spark runs it.
    """
    current = latest_commits(commits).withColumnRenamed("offset", "committed_offset")
    ends = log_end_offsets(envelopes)
    return (current.join(ends, ["topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "commit_time",
                    "log_end_offset",
                    (F.col("log_end_offset") - F.col("committed_offset")).alias("lag")))
