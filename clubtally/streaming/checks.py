"""Streaming checks that flag enrollments whose charges need review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, date_add, explode, isnull, lit, when

from clubtally.functions.utc import MICROS_PER_DAY, micros_between, utc_day
from clubtally.operators.joins import join_many_to_many, join_dimension
from clubtally.operators.ordered import join_as_of
from clubtally.operators.rows import union_all
from clubtally.plans.changes import versions
from clubtally.plans.membership.register import ENROLLMENT_KEY
from clubtally.session import together
from clubtally.sources.journal import Entry
from clubtally.sources.keyed import FixedTable, KeyedTable
from clubtally.sources.workspace import materialize
from clubtally.streaming.job import StreamingJob, deduplicate_stream

CHANGE_SCHEMA = (
    "change_id bigint, member_id bigint, activity_id bigint, changed_at timestamp"
)


class QuickCancellations(StreamingJob):
    """Match each join event to every leave event for the same enrollment in the next 24 hours.

    All join and leave events are stored in `events`, so they can arrive out of order. A match is
    appended to `cancellations` by the micro-batch that completes the pair.
    """

    feeds = ("enrollment_changes",)
    starts_empty = {
        "events": f"{CHANGE_SCHEMA}, is_enrolled boolean",
        "cancellations": """join_id bigint, leave_id bigint, member_id bigint, activity_id bigint,
                            joined_at timestamp, left_at timestamp""",
    }

    @property
    def events(self) -> KeyedTable:
        return KeyedTable(self.journal, "events", [*ENROLLMENT_KEY, "change_id"])

    def stream(self, enrollment_changes: DataFrame) -> DataFrame:
        return deduplicate_stream(versions.enrollment_changes(enrollment_changes))

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        with together(self.spark) as submit:
            submit(self.events.upsert, entry, batch)
            events = _with_history(batch, self.events, ENROLLMENT_KEY)
            entry.write("cancellations", _match_new_cancellations(events))

    def result(self) -> DataFrame:
        return self.journal.read_appended("cancellations")


class OrphanJoins(StreamingJob):
    """Flag join events whose member was 'deleted' or 'unknown' at event time.

    Both feeds are stored in `events`. Each micro-batch re-evaluates all join events for the
    members it contains, so a late member change can add or retract findings.
    """

    feeds = ("member_changes", "enrollment_changes")
    starts_empty = {
        "events": f"{CHANGE_SCHEMA}, is_member boolean, is_join boolean",
        "findings": f"{CHANGE_SCHEMA}, reason string",
    }

    @property
    def findings(self) -> KeyedTable:
        return KeyedTable(self.journal, "findings", ["member_id", "change_id"])

    @property
    def events(self) -> KeyedTable:
        return KeyedTable(self.journal, "events", ["member_id", "is_join", "change_id"])

    @property
    def registered(self) -> FixedTable:
        return FixedTable(self.journal, "registered", ["member_id"])

    def set_up(self, entry: Entry) -> None:
        ids = self.tables.members.selectExpr(
            "member_id", "true AS in_snapshot"
        ).distinct()
        self.registered.create(entry, ids)

    def stream(
        self, member_changes: DataFrame, enrollment_changes: DataFrame
    ) -> DataFrame:
        """Union and deduplicate events from both feeds; `is_member` is null for join events."""
        member_events = versions.member_changes(member_changes).drop(
            "member_name", "type_id"
        )
        join_events = enrollment_changes.where("kind = 'join'").select(
            *ENROLLMENT_KEY, *versions.VERSION_ORDER
        )
        events = deduplicate_stream(union_all([join_events, member_events]))
        return events.withColumn("is_join", isnull("is_member"))

    def apply(self, batch: DataFrame, entry: Entry) -> None:
        with together(self.spark) as submit:
            submit(self.events.upsert, entry, batch)
            self.findings.upsert(entry, self._corrections(batch), deleted_if="is_sound")

    def result(self) -> DataFrame:
        return self.findings.read()

    def _corrections(self, batch: DataFrame) -> DataFrame:
        """Return the re-evaluated join events whose result differs from the stored findings."""
        affected_members = batch.select("member_id").distinct()
        events = _with_history(batch, self.events, ["member_id"]).drop(
            "is_new", "is_join"
        )
        evaluated = self._verdicts(events, self.registered.read(affected_members))
        stored = self.findings.read(affected_members).selectExpr(
            "change_id", "reason AS stored_reason"
        )
        return (
            evaluated.join(stored, "change_id", "left")
            .where("reason IS DISTINCT FROM stored_reason")
            .drop("stored_reason")
        )

    def _verdicts(self, events: DataFrame, snapshot_members: DataFrame) -> DataFrame:
        join_events = events.where("is_member IS NULL").drop("is_member")
        member_events = events.where("is_member IS NOT NULL").drop("activity_id")
        join_events = join_as_of(
            join_events,
            member_events,
            ["member_id"],
            *versions.VERSION_ORDER,
            skewed_like=events,
        )
        was_member = coalesce("is_member", "in_snapshot")
        reason = when(was_member.isNull(), "unknown").when(~was_member, "deleted")
        return (
            join_dimension(
                join_events, snapshot_members, "member_id", "left", skewed_like=events
            )
            .select("change_id", *ENROLLMENT_KEY, "changed_at", reason.alias("reason"))
            .withColumn("is_sound", isnull("reason"))
        )


def _with_history(
    batch: DataFrame, history_table: KeyedTable, keys: list[str]
) -> DataFrame:
    """Union a batch with the stored events for its keys, flagging batch rows with `is_new`."""
    events = batch.withColumn("is_new", lit(True))
    history = history_table.read(among=batch.select(*keys).distinct())
    return materialize(events.unionByName(history.withColumn("is_new", lit(False))))


def _match_new_cancellations(events: DataFrame) -> DataFrame:
    """Return the join/leave pairs in which at least one event is new.

    Each join event is compared only with leave events from the same UTC day or the next.
    """
    join_events = events.where("is_enrolled").selectExpr(
        *ENROLLMENT_KEY,
        "change_id AS join_id",
        "changed_at AS joined_at",
        "is_new AS join_is_new",
    )
    leave_events = events.where("NOT is_enrolled").selectExpr(
        *ENROLLMENT_KEY,
        "change_id AS leave_id",
        "changed_at AS left_at",
        "is_new AS leave_is_new",
    )
    day_joined = utc_day("joined_at")
    join_events = join_events.withColumn(
        "day", explode(array(day_joined, date_add(day_joined, 1)))
    )
    return (
        join_many_to_many(
            join_events,
            leave_events.withColumn("day", utc_day("left_at")),
            [*ENROLLMENT_KEY, "day"],
        )
        .where("join_is_new OR leave_is_new")
        .where("joined_at < left_at OR joined_at = left_at AND join_id < leave_id")
        .where(micros_between("joined_at", "left_at") <= MICROS_PER_DAY)
        .select("join_id", "leave_id", *ENROLLMENT_KEY, "joined_at", "left_at")
    )
