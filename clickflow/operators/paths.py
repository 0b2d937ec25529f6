"""The most frequent paths that sessions take through the shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions.timestamps import minute_index, strip_ws
from clickflow.operators.sessions import session_assign
from clickflow.operators.tables import lookup, store


def session_paths(enriched: DataFrame, top: int = 10) -> DataFrame:
    """Per channel: path_rank (1 to ``top``), path and the number of sessions that took it.

    A path is the list of event kinds (names trimmed and in lower case) of a
    whole session, by time and then ``row_id``. Events without a name are no
    steps; events without a client or a time belong to no session. Among
    equally frequent paths shorter ones come first, then the string order of
    the first kind that differs. A session has its greatest channel.

    A crawler's session may hold a third of all events, so paths are never
    gathered to be counted. Each step is hashed with its place in the session,
    and these hashes add up to a 128-bit fingerprint of the path in partial
    aggregates. Only paths that can reach the top are written out as lists.
    """
    events = enriched.where("client_id IS NOT NULL AND event_ts IS NOT NULL").select(
        "row_id", "client_id", "event_ts", "channel", F.lower(strip_ws(F.col("event_name"))).alias("kind")
    )
    assigned = store(
        session_assign(events, keep=("event_ts", "channel", "kind")).withColumn("minute", minute_index(F.col("event_ts"))),
        "session_events",
    )
    # Places are counted per minute and then over the minutes of a session, so no window holds a whole session.
    earlier = Window.partitionBy("client_id", "session_seq").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = assigned.groupBy("client_id", "session_seq", "minute").agg(F.count("kind").alias("n")).select(
        "client_id", "minute", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    so_far = Window.partitionBy("client_id", "minute").orderBy("event_ts", "row_id").rowsBetween(Window.unboundedPreceding, 0)
    steps = store(
        assigned.withColumn("place", F.count("kind").over(so_far)).join(minutes, ["client_id", "minute"]).select(
            F.struct("client_id", "session_seq").alias("session"), "channel", "kind",
            (F.col("before") + F.col("place")).alias("place"),
        ),
        "session_steps",
    )
    named = F.col("kind").isNotNull()
    sessions = steps.groupBy("session").agg(
        F.max("channel").alias("channel"), F.count("kind").alias("length"),
        F.bit_xor(F.when(named, F.xxhash64("place", "kind"))).alias("print"),
        F.bit_xor(F.when(named, F.xxhash64("kind", "place"))).alias("print2"),
    ).where("length > 0")
    paths = sessions.groupBy("channel", "length", "print", "print2").agg(
        F.count(F.lit(1)).alias("sessions"), F.min("session").alias("session")
    )
    # Spark cuts each task's paths to the leading ones before they meet by channel.
    leading = F.rank().over(Window.partitionBy("channel").orderBy(F.desc("sessions"), "length"))
    chosen = paths.withColumn("leading", leading).where(F.col("leading") <= top).select(
        "session", F.struct("channel", "length", "sessions").alias("of")
    )
    written = (
        lookup(steps.where(named).drop("channel"), chosen, "session", "place").where("of IS NOT NULL")
        .groupBy("session", "of").agg(F.array_sort(F.collect_list(F.struct("place", "kind"))).alias("steps"))
        .select("of.*", F.col("steps.kind").alias("path"))
    )
    order = Window.partitionBy("channel").orderBy(F.desc("sessions"), "length", "path")
    return (
        written.withColumn("path_rank", F.row_number().over(order)).where(F.col("path_rank") <= top)
        .select("channel", "path_rank", "path", "sessions")
    )
