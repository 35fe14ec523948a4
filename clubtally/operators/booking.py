"""Allocation of resources, such as rooms or people, that can serve one request at a time."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    exists,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from clubtally.functions.week import periods_overlap
from clubtally.operators.joins import join_dimension
from clubtally.operators.ordered import top_n_per_group
from clubtally.operators.rows import union_all
from clubtally.sources.workspace import LoopScratch, materialize, materialize_with_count

# Maximum bids considered per resource in one pass. The rest remain candidates for the next pass.
BIDS_PER_PASS = 500


def book_resources(
    candidates: DataFrame, bids_per_pass: int = BIDS_PER_PASS
) -> DataFrame:
    """Greedily allocate resources and return the assigned (`request`, `resource`) pairs.

    `candidates` has one row per `request` and eligible `resource`, with the request's weekly
    `periods` and the number of resources it needs, `demand`. It is read several times. A resource
    is never assigned to overlapping requests, and demand is left unmet only if all of a request's
    remaining candidates conflict with an existing assignment.

    In each pass, requests bid for resources and each resource accepts every bid it can, at least
    one. Infeasible candidates are then filtered out, and the loop repeats until none remain.
    """
    assignments = []
    scratch = LoopScratch(candidates.sparkSession)
    for pass_no in count():
        bookings = materialize(
            _resolve_bids(_generate_bids(candidates, pass_no), bids_per_pass)
        )
        new_assignments = bookings.select(
            explode("requests").alias("request"), "resource"
        )
        assignments.append(new_assignments)

        assignment_counts = new_assignments.groupBy("request").agg(
            F.count("*").alias("n_granted")
        )
        unfulfilled = (
            join_dimension(candidates, assignment_counts, "request", "left")
            .withColumn("demand", expr("demand - coalesce(n_granted, 0)"))
            .where("demand > 0")
        )
        is_available = col("booked").isNull() | ~periods_overlap("periods", "booked")
        with scratch.next_pass():
            candidates, n_candidates = materialize_with_count(
                join_dimension(
                    unfulfilled,
                    bookings.drop("requests"),
                    "resource",
                    "left",
                    skewed_like=candidates,
                )
                .where(is_available)
                .select("request", "resource", "periods", "demand")
            )
        if not n_candidates:
            return union_all(assignments)


def _generate_bids(candidates: DataFrame, pass_no: int) -> DataFrame:
    """Hash each request's candidates into `demand` buckets and generate one bid per bucket."""
    hashed_candidates = candidates.withColumn(
        "draw", xxhash64("request", "resource", lit(pass_no))
    )
    return (
        hashed_candidates.groupBy("request", pmod("draw", "demand"))
        .agg(
            F.min(struct("draw", "resource", "periods")).alias("bid"),
            F.count("*").alias("n"),
        )
        .select("request", col("n").alias("n_options"), "bid.*")
    )


def _resolve_bids(bids: DataFrame, bids_per_pass: int) -> DataFrame:
    """Return the accepted `requests` and `booked` periods for each resource.

    Requests with the fewest alternatives take priority, which reduces unmet demand.
    """
    priority = ["n_options", "draw", "request"]
    queues = (
        top_n_per_group(bids, ["resource"], priority, bids_per_pass, "place")
        .groupBy("resource")
        .agg(
            sort_array(collect_list(struct("place", "request", "periods"))).alias(
                "queue"
            )
        )
    )

    def accept_if_available(accepted: Column, bid: Column) -> Column:
        has_conflict = exists(
            accepted, lambda other: periods_overlap(other["periods"], bid["periods"])
        )
        return when(has_conflict, accepted).otherwise(concat(accepted, array(bid)))

    resolved = queues.select(
        "resource",
        aggregate("queue", F.slice("queue", 1, 0), accept_if_available).alias(
            "granted"
        ),
    )
    return resolved.selectExpr(
        "resource", "granted.request AS requests", "flatten(granted.periods) AS booked"
    )
