"""Persons behind the user and client ids of an event export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.components import smallest_reachable
from clickflow.operators.tables import lookup_every, store


def identity_stitching(log: DataFrame) -> DataFrame:
    """One row per distinct id: id_type, id, person_id, and how many ids of each type the person has.

    Ids that stand in one row belong to one person, and so do all that a chain
    of such rows links. Every id is represented by the first row that holds it,
    so links run between row numbers, and the smallest that can be reached is
    the ``person_id``. Ids are compared byte for byte; NULL is no id.
    """
    # Rows repeat the same two ids very often; only their first row matters.
    rows = store(log.groupBy("user_id", "client_id").agg(F.min("row_id").alias("row_id")), "id_pairs")
    ids = [F.struct(F.lit(kind).alias("id_type"), F.col(f"{kind}_id").alias("id")) for kind in ("user", "client")]
    held = store(
        rows.select("row_id", F.explode(F.array(*ids)).alias("key")).where("key.id IS NOT NULL"), "held_ids"
    )
    first = store(held.groupBy("key").agg(F.min("row_id").alias("node")), "first_rows")
    links = lookup_every(held, first, "key", "row_id").select("node", F.col("row_id").alias("other"))
    person = F.coalesce("other", "node").alias("person_id")
    members = store(first.join(smallest_reachable(links), "node", "left").select("key", person), "persons")
    sizes = store(
        members.groupBy("person_id").agg(
            F.count_if(F.col("key.id_type") == "user").alias("user_ids"),
            F.count_if(F.col("key.id_type") == "client").alias("client_ids"),
        ),
        "person_sizes",
    )
    return lookup_every(members, sizes, "person_id", "key").select("key.*", "person_id", "user_ids", "client_ids")
