"""First-come, first-served allocation of class places without schedule clashes.

Processed sequentially, each enrollment depends on all earlier ones, but only through two things:
when each class reaches capacity, and which classes the member was already admitted to. This
allows a fixed-point iteration: given estimated capacity cutoffs, all members are evaluated in
parallel, and the results update the estimates. Each iteration corrects the earliest wrong
decision, so the loop converges to the sequential result. Only members affected by a changed
estimate are re-evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    isnull,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from clubtally.functions.week import (
    PERIODS_TYPE,
    merge_periods,
    periods_overlap,
    slot_period,
)
from clubtally.operators.joins import join_dimension
from clubtally.operators.ordered import numbered
from clubtally.operators.rows import empty_dataframe, repartition_for_compute, union_all
from clubtally.operators.skew import KeyProfile
from clubtally.plans.membership.register import (
    ENROLLMENT_KEY,
    get_first_enrollments,
    pair_profile,
)
from clubtally.plans.timetable.slots import valid_slots
from clubtally.sources.journal import Entry, Journal
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import (
    LoopScratch,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# A member's enrollments are processed in chunks of this size, with one row per chunk (`run`).
CHUNK_SIZE = 500
QUEUE_ORDER = ["is_undated", "first_enrolled_at"]
WITHIN_CAPACITY = "places IS NULL OR queue_no <= places"
TABLE_BY_STATUS = {
    "admitted": "admissions",
    "waiting": "waiting_lists",
    "clash": "clashes",
}


def allocate_places(tables: GymTables, run_length: int = CHUNK_SIZE) -> DataFrame:
    """Return each enrollment's `status`, plus its waitlist position (`wait_no`) if 'waiting'.

    Enrollments are ordered by first sign-up time (nulls last), then by member and activity. An
    enrollment is a 'clash' if it overlaps a class the member is already 'admitted' to. A class
    has the capacity of its smallest surveyed room, or is unlimited if it has no such room.
    """
    profile = pair_profile(tables)
    classes = _get_class_periods_and_capacity(tables)
    enrollments = get_first_enrollments(tables.enrollments)
    enrollments = enrollments.withColumn("is_undated", isnull("first_enrolled_at"))
    queued = numbered(
        enrollments,
        ["activity_id"],
        [*QUEUE_ORDER, "member_id"],
        "queue_no",
        None,
        profile,
    )
    queued = materialize(
        join_dimension(queued, classes, "activity_id", "left", profile)
    )

    clashes, skip_counts = _resolve_clashes(queued, profile, run_length)
    overflow = materialize(
        _get_overflow_without_clashes(queued, clashes, skip_counts, profile)
    )
    within_capacity = queued.where(WITHIN_CAPACITY).join(
        clashes.where(WITHIN_CAPACITY), ENROLLMENT_KEY, "left_anti"
    )
    promoted = overflow.where("is_open")
    waitlisted = overflow.where("NOT is_open").drop("is_open")
    waitlisted = numbered(
        waitlisted, ["activity_id"], ["queue_no"], "wait_no", None, profile
    )
    return union_all(
        [
            within_capacity.selectExpr(*ENROLLMENT_KEY, "'admitted' AS status"),
            promoted.selectExpr(*ENROLLMENT_KEY, "'admitted' AS status"),
            waitlisted.selectExpr(*ENROLLMENT_KEY, "'waiting' AS status", "wait_no"),
            clashes.selectExpr(*ENROLLMENT_KEY, "'clash' AS status"),
        ]
    )


def publish_allocation(tables: GymTables, journal: Journal) -> Entry:
    """Publish the `admissions`, `waiting_lists` and `clashes` tables in one journal entry."""
    with journal.publish() as entry:
        # Each union branch has a constant status, so filtering on it prunes the other branches.
        allocation = allocate_places(tables)
        entry.write_all(
            **{
                name: allocation.where(col("status") == status)
                for status, name in TABLE_BY_STATUS.items()
            }
        )
    return entry


def _get_class_periods_and_capacity(tables: GymTables) -> DataFrame:
    """Return `periods` and capacity (`places`, null if unlimited) per activity with a valid slot."""
    slots = valid_slots(tables).dropna(subset="activity_id")
    min_capacity = F.min("capacity")
    return materialize(
        join_dimension(slots, tables.room_sites, "room_id", "left")
        .groupBy("activity_id")
        .agg(
            merge_periods(collect_set(slot_period())).alias("periods"),
            when(min_capacity < 0, 0).otherwise(min_capacity).alias("places"),
        )
    )


def _resolve_clashes(
    queued: DataFrame, profile: KeyProfile, run_length: int
) -> tuple[DataFrame, DataFrame]:
    """Iterate to convergence and return the clashing enrollments and `n_skipped` per activity."""
    spark = queued.sparkSession
    candidates, metrics = materialize_with_metrics(
        _get_clash_candidates(queued.where("periods IS NOT NULL"), profile, run_length),
        last_run=F.max("run"),
    )
    over_capacity = materialize(_filter_over_capacity(candidates))
    skip_counts = empty_dataframe(spark, "activity_id bigint, n_skipped bigint")
    claimed = empty_dataframe(
        spark, "member_id bigint, claimed array<struct<minute: int, run: bigint>>"
    )
    retained_clashes = empty_dataframe(spark, "member_id bigint")
    scratch, pending = LoopScratch(spark), candidates
    while True:
        with scratch.next_pass():
            estimated = join_dimension(
                pending, skip_counts, "activity_id", "left", profile
            )
            estimated = estimated.withColumn("is_open", _is_open("n_skipped"))
            evaluated = _flag_clashes(estimated, claimed, profile)
            evaluated = materialize(evaluated) if metrics["last_run"] else evaluated
            rejected = evaluated.where("is_clash").select(
                *ENROLLMENT_KEY, "queue_no", "places"
            )
            clashes = materialize(union_all([rejected, retained_clashes]))

            prev_skip_counts, skip_counts = skip_counts, materialize(
                _count_skipped(clashes, profile)
            )
            stale_members = _find_mispredicted_members(
                over_capacity, prev_skip_counts, skip_counts, profile
            )
            if metrics["last_run"]:
                new_claimed = materialize(_update_claimed_minutes(evaluated, claimed))
                changed = new_claimed.subtract(claimed).union(
                    claimed.subtract(new_claimed)
                )
                stale_members, claimed = (
                    stale_members.union(changed.select("member_id")),
                    new_claimed,
                )
            stale_members, n_stale = materialize_with_count(stale_members.distinct())
            if not n_stale:
                return clashes, skip_counts
            pending = join_dimension(
                candidates, stale_members, "member_id", "left_semi", profile
            )
            retained_clashes = join_dimension(
                clashes, stale_members, "member_id", "left_anti", profile
            )


def _get_overflow_without_clashes(
    queued: DataFrame, clashes: DataFrame, skip_counts: DataFrame, profile: KeyProfile
) -> DataFrame:
    """Return non-clashing enrollments queued beyond capacity; `is_open` marks those with a place."""
    overflow = join_dimension(
        _filter_over_capacity(queued), skip_counts, "activity_id", "left", profile
    )
    flagged = overflow.select(
        *ENROLLMENT_KEY, "queue_no", _is_open("n_skipped").alias("is_open")
    )
    return flagged.join(_filter_over_capacity(clashes), ENROLLMENT_KEY, "left_anti")


def _filter_over_capacity(enrollments: DataFrame) -> DataFrame:
    """Return enrollments that exceed class capacity unless earlier ones are skipped."""
    return enrollments.where("queue_no > places").select(
        *ENROLLMENT_KEY, "queue_no", "places"
    )


def _is_open(skip_count_col: str) -> Column:
    return expr(f"(queue_no > places + coalesce({skip_count_col}, 0)) IS NOT TRUE")


def _find_mispredicted_members(
    over_capacity: DataFrame,
    prev_skip_counts: DataFrame,
    skip_counts: DataFrame,
    profile: KeyProfile,
) -> DataFrame:
    """Return members for whom the new skip counts change a class from full to open or vice versa."""
    joined = prev_skip_counts.toDF("activity_id", "n_guessed").join(
        skip_counts, "activity_id", "full"
    )
    changed = materialize(joined.where("n_guessed IS DISTINCT FROM n_skipped"))
    affected = join_dimension(over_capacity, changed, "activity_id", "inner", profile)
    return affected.where(_is_open("n_guessed") != _is_open("n_skipped")).select(
        "member_id"
    )


def _get_clash_candidates(
    enrollments: DataFrame, profile: KeyProfile, run_length: int
) -> DataFrame:
    """Return enrollments that may be part of a clash, with their `run` and overlapping `periods`.

    `run` is the chunk index. Members with multiple chunks keep all enrollments and periods.
    """
    # Primitive arrays produce much less shuffle data than arrays of structs.
    enrollments = enrollments.select("*", "periods.starts", "periods.ends").drop(
        "periods"
    )
    enrollments = numbered(
        enrollments,
        ["member_id"],
        [*QUEUE_ORDER, "activity_id"],
        "turn",
        "n_pairs",
        profile,
    )
    fields = ["turn", "activity_id", "queue_no", "places"]
    entry = struct(*fields, arrays_zip("starts", "ends").alias("periods"))

    # With starts and ends sorted independently, periods overlap wherever a start precedes the
    # previous end.
    starts, ends = (
        sort_array(flatten(collect_list(name))) for name in ("starts", "ends")
    )
    next_starts = F.slice(starts, 2, size(starts)).alias("starts")
    overlaps = F.filter(
        arrays_zip(next_starts, ends.alias("ends")), lambda p: p.starts < p.ends
    )
    candidate_periods = F.filter(
        "periods",
        lambda period: col("has_runs") | periods_overlap(array(period), "doubled"),
    )
    return (
        enrollments.withColumn("run", expr(f"(turn - 1) div {run_length}"))
        .groupBy("member_id", "run", (col("n_pairs") > run_length).alias("has_runs"))
        .agg(collect_list(entry).alias("entries"), overlaps.alias("doubled"))
        .where("has_runs OR size(doubled) > 0")
        .select("member_id", "run", "has_runs", "doubled", inline("entries"))
        .select(
            "member_id", "run", "has_runs", *fields, candidate_periods.alias("periods")
        )
        .where("size(periods) > 0")
    )


def _flag_clashes(
    enrollments: DataFrame, claimed: DataFrame, profile: KeyProfile
) -> DataFrame:
    """Add `is_clash` by folding over each chunk, starting from minutes booked by earlier chunks."""
    entry = struct("turn", "activity_id", "queue_no", "places", "periods", "is_open")
    chunks = (
        repartition_for_compute(enrollments, "member_id", "run")
        .groupBy("member_id", "run", "has_runs")
        .agg(sort_array(collect_list(entry)).alias("entries"))
    )

    def build_state(busy_periods: Column, clash_flags: Column) -> Column:
        return struct(
            busy_periods.cast(PERIODS_TYPE).alias("busy"), clash_flags.alias("clashes")
        )

    def update_state(acc: Column, enrollment: Column) -> Column:
        busy_periods = when(
            enrollment.is_open, concat(acc.busy, enrollment.periods)
        ).otherwise(acc.busy)
        clash_state = build_state(acc.busy, array_append(acc.clashes, True))
        no_clash_state = build_state(busy_periods, array_append(acc.clashes, False))
        return when(
            periods_overlap(enrollment.periods, acc.busy), clash_state
        ).otherwise(no_clash_state)

    earlier_claims = F.filter(
        coalesce("claimed", array()), lambda claim: claim.run < col("run")
    )
    busy_periods = transform(
        earlier_claims, lambda claim: struct(claim.minute, claim.minute + 1)
    )
    final_state = aggregate(
        "entries",
        build_state(busy_periods, array().cast("array<boolean>")),
        update_state,
    )
    return (
        join_dimension(chunks, claimed, "member_id", "left", profile)
        .withColumn("is_clash", final_state["clashes"])
        .select(
            "member_id", "run", "has_runs", inline(arrays_zip("entries", "is_clash"))
        )
        .select("member_id", "run", "has_runs", "entries.*", "is_clash")
    )


def _count_skipped(clashes: DataFrame, profile: KeyProfile) -> DataFrame:
    """Count, per activity, the enrollments skipped for a clash before it reaches capacity."""
    clashes = clashes.select("activity_id", "queue_no", "places").dropna()
    return (
        numbered(clashes, ["activity_id"], ["queue_no"], "clash_no", None, profile)
        .where("queue_no - clash_no < places")
        .groupBy("activity_id")
        .agg(count("*").alias("n_skipped"))
    )


def _update_claimed_minutes(evaluated: DataFrame, prev_claimed: DataFrame) -> DataFrame:
    """For members with multiple chunks, return the first chunk to book each minute of the week.

    Members absent from `evaluated` keep their row from `prev_claimed`.
    """
    unchanged = prev_claimed.join(
        evaluated.select("member_id").distinct(), "member_id", "left_anti"
    )
    return unchanged.union(
        evaluated.where("has_runs AND is_open AND NOT is_clash")
        .select("member_id", "run", inline("periods"))
        .withColumn("minute", explode(sequence("starts", col("ends") - 1)))
        .groupBy("member_id", "minute")
        .agg(F.min("run").alias("run"))
        .groupBy("member_id")
        .agg(collect_list(struct("minute", "run")).alias("claimed"))
    )
