"""Activity revenue reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, try_divide

from clubtally.functions.money import from_cents, to_money, sum_money, to_cents
from clubtally.operators.joins import join_dimension
from clubtally.operators.ordered import numbered, running, sum_before
from clubtally.plans.billing.pricing import charges
from clubtally.plans.timetable.slots import get_slots_with_room, known_teaching
from clubtally.sources.tables import GymTables
from clubtally.sources.workspace import materialize, materialize_with_metrics


def compute_activity_revenue(tables: GymTables) -> DataFrame:
    """Return the total `revenue` of each activity that has charges."""
    return (
        charges(tables)
        .groupBy("activity_id")
        .agg(sum_money("amount_due").alias("revenue"))
    )


def build_activity_revenue_cube(tables: GymTables) -> DataFrame:
    """Aggregate charges, members and amounts by activity and type, with subtotals under null ids.

    Charges are pre-aggregated per activity and, with a null activity, per member. A member has at
    most one charge per activity and exactly one type, so all subtotals, including distinct member
    counts, are plain sums of those rows.
    """
    measures = ("extras_gross", "discount_total", "extras_due")
    partial_sums = (
        charges(tables)
        .groupingSets(
            [("type_id", "activity_id"), ("type_id", "member_id")],
            "type_id",
            "activity_id",
            "member_id",
        )
        .agg(
            count("*").alias("n_charges"),
            F.sum("extra_fee").alias("extras_gross"),
            F.sum("discount_amount").alias("discount_total"),
        )
        .withColumn("extras_due", col("extras_gross") - col("discount_total"))
        .withColumn("n_members", expr("if(activity_id IS NULL, 1, n_charges)"))
    )
    return partial_sums.groupingSets(
        [("activity_id", "type_id"), ("activity_id",)], "activity_id", "type_id"
    ).agg(
        F.sum("n_charges").alias("n_charges"),
        F.sum("n_members").alias("n_members"),
        *(sum_money(measure).alias(measure) for measure in measures),
    )


def activity_revenue_ranking(tables: GymTables) -> DataFrame:
    """Return each activity's revenue rank and cumulative revenue share, including ties."""
    activity_revenue, metrics = materialize_with_metrics(
        tables.activities.join(
            compute_activity_revenue(tables), "activity_id", "left"
        ).select("activity_id", "activity_name", to_money("revenue").alias("revenue")),
        total=F.sum("revenue").cast("double"),
    )
    revenue_groups = activity_revenue.groupBy("revenue").agg(
        count("*").alias("n_activities"),
        F.sum("revenue").alias("earned"),
        (-col("revenue")).alias("highest_first"),
    )
    ranks = running(
        revenue_groups,
        [],
        ["highest_first"],
        n_above=sum_before(col("n_activities")),
        earned_above=sum_before(col("earned")),
    )
    cumulative_revenue = expr("double(coalesce(earned_above, 0) + earned)")
    ranks = ranks.select(
        "revenue",
        expr("coalesce(n_above, 0) + 1").alias("revenue_rank"),
        try_divide(cumulative_revenue, lit(metrics["total"] or 0.0)).alias(
            "cumulative_share"
        ),
    )
    return join_dimension(activity_revenue, materialize(ranks), "revenue").select(
        *activity_revenue.columns, "revenue_rank", "cumulative_share"
    )


def compute_professor_revenue_share(tables: GymTables) -> DataFrame:
    """Split each activity's revenue equally among its professors and sum it per professor.

    Remainder cents go one each to the lowest professor ids, so the shares add up exactly.
    """
    teaching = numbered(
        known_teaching(tables),
        ["activity_id"],
        ["professor_id"],
        "place",
        size="n_professors",
        skewed_like=tables.teaches,
    )
    activity_revenue = materialize(
        compute_activity_revenue(tables).withColumn("cents", to_cents("revenue"))
    )
    share_cents = expr("cents div n_professors + int(place <= cents % n_professors)")
    shares = (
        join_dimension(
            teaching,
            activity_revenue,
            "activity_id",
            "left",
            skewed_like=tables.teaches,
        )
        .groupBy("professor_id")
        .agg(count("*").alias("n_activities"), F.sum(share_cents).alias("cents"))
    )
    return tables.professors.join(shares, "professor_id", "left").select(
        "professor_id",
        coalesce("n_activities", lit(0)).alias("n_activities"),
        from_cents("cents").alias("revenue_share"),
    )


def find_undelivered_charges(tables: GymTables) -> DataFrame:
    """Return the charges for activities that have no usable slot or no known professor."""
    activities = tables.activities
    for flag, source_df in (
        ("no_slot", get_slots_with_room(tables)),
        ("no_professor", known_teaching(tables)),
    ):
        matched = (
            source_df.select("activity_id").distinct().withColumn(flag, lit(False))
        )
        activities = activities.join(matched, "activity_id", "left").fillna(
            True, subset=flag
        )
    undelivered = materialize(activities.where("no_slot OR no_professor"))

    flags = undelivered.select("activity_id", "no_slot", "no_professor")
    affected_charges = charges(tables.replace(activities=undelivered))
    return join_dimension(
        affected_charges, flags, "activity_id", skewed_like=tables.enrollments
    ).select("member_id", "activity_id", "amount_due", "no_slot", "no_professor")
