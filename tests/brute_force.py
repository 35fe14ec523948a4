"""Brute-force invariant checks for queries that have no exact SQL reference result.

Each check takes the query's result rows and a function that runs SQL on the same tables.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import timedelta
from functools import cache
from itertools import combinations, product

import numpy as np
import pytest

SqlRunner = Callable[[str], list[tuple]]


def group_by_key(pairs: Iterable[tuple]) -> dict:
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def overlaps(a: tuple, b: tuple) -> bool:
    """Return whether two half-open (weekday, start, end) intervals overlap."""
    return a[0] == b[0] and a[1] < b[2] and b[1] < a[2]


def valid_slots(run_sql: SqlRunner) -> list[tuple]:
    interval = "(iso_weekday, start_minute, end_minute)"
    return run_sql(f"SELECT slot_id, activity_id, room_id, {interval} FROM valid_slots")


def billing_run(rows: list[tuple], run_sql: SqlRunner) -> None:
    query = "SELECT type_id, count(*), count(*), sum(total_due) FROM bills GROUP BY 1 ORDER BY 1"
    assert rows == run_sql(query)


def resolve_room_clashes(rows: list[tuple], run_sql: SqlRunner) -> None:
    class_sizes = dict(run_sql("SELECT activity_id, count(*) FROM pairs GROUP BY 1"))
    slots = [slot for slot in valid_slots(run_sql) if slot[2] is not None]
    intervals = {slot_id: interval for slot_id, _, _, interval in slots}
    weights = {
        slot_id: class_sizes.get(activity, 0) for slot_id, activity, _, _ in slots
    }
    day_slots = group_by_key(
        ((room, interval[0]), slot_id) for slot_id, _, room, interval in slots
    )

    @cache
    def max_weight(room_day: tuple, free_from: int) -> int:
        feasible = (
            slot for slot in day_slots[room_day] if intervals[slot][1] >= free_from
        )
        return max(
            (
                weights[slot] + max_weight(room_day, intervals[slot][2])
                for slot in feasible
            ),
            default=0,
        )

    assert sorted(row[:2] for row in rows) == sorted(day_slots)
    for room, weekday, total_weight, kept_weight, kept, moved in rows:
        assert (kept, moved) == (
            sorted(kept),
            sorted(day_slots[room, weekday] - set(kept)),
        )
        assert not any(
            overlaps(intervals[a], intervals[b]) for a, b in combinations(kept, 2)
        )
        assert all(
            any(overlaps(intervals[slot], intervals[other]) for other in kept)
            for slot in moved
        )
        assert total_weight == sum(weights[slot] for slot in day_slots[room, weekday])
        assert (
            kept_weight
            == sum(weights[slot] for slot in kept)
            == max_weight((room, weekday), 0)
        )


def assign_missing_rooms(rows: list[tuple], run_sql: SqlRunner) -> None:
    rooms = {room for (room,) in run_sql("SELECT room_id FROM rooms")}
    slots = valid_slots(run_sql)
    activity_rooms = group_by_key(
        (a, room) for _, a, room, _ in slots if room in rooms and a is not None
    )
    bookings = group_by_key((room, interval) for _, _, room, interval in slots)
    candidates = {
        slot_id: {
            r
            for r in activity_rooms[activity]
            if not any(overlaps(interval, b) for b in bookings[r])
        }
        for slot_id, activity, room, interval in slots
        if room not in rooms
    }
    _assert_maximal(rows, candidates, {slot[0]: {slot[3]} for slot in slots})


def assign_lead_professors(rows: list[tuple], run_sql: SqlRunner) -> None:
    activity_ids = {
        activity for (activity,) in run_sql("SELECT activity_id FROM activities")
    }
    intervals = group_by_key(
        (a, interval) for _, a, _, interval in valid_slots(run_sql) if a in activity_ids
    )
    professors = group_by_key(
        run_sql("SELECT activity_id, professor_id FROM known_teaching")
    )
    _assert_maximal(
        rows, {activity: professors[activity] for activity in intervals}, intervals
    )


def rebuild_timetable(rows: list[tuple], run_sql: SqlRunner) -> None:
    original_slots = {row[0]: row[1:] for row in run_sql("FROM timetable")}
    valid_slot_ids = {slot[0] for slot in valid_slots(run_sql)}
    rooms = {room for (room,) in run_sql("SELECT room_id FROM rooms")}
    professors_by_activity = group_by_key(
        run_sql("SELECT activity_id, professor_id FROM teaching")
    )
    schedules = defaultdict(list)
    assert [row[0] for row in rows] == sorted(original_slots)

    def get_resources(activity: int | None) -> list[tuple]:
        professors = [
            ("professor", professor) for professor in professors_by_activity[activity]
        ]
        return professors + [("activity", activity)] * (activity is not None)

    for slot_id, activity, room, day, start, end, status, *original_placement in rows:
        assert (activity, *original_placement) == original_slots[slot_id]
        assert (status == "invalid") == (slot_id not in valid_slot_ids)
        if status in ("invalid", "unplaced"):
            assert room is day is start is end is None
            continue
        assert (status == "kept") == ([room, day, start, end] == original_placement)
        assert room in rooms and 1 <= day <= 7 and 0 <= start < end <= 1440
        assert end - start == original_placement[3] - original_placement[2]
        for resource in [("room", room), *get_resources(activity)]:
            schedules[resource].append((day, start, end))
    for schedule in schedules.values():
        assert not any(overlaps(a, b) for a, b in combinations(schedule, 2))

    for activity, duration in {
        (row[1], row[-1] - row[-2]) for row in rows if row[6] == "unplaced"
    }:
        for room, day in product(rooms, range(1, 8)):
            bookings = [
                b
                for key in [("room", room), *get_resources(activity)]
                for b in schedules[key]
            ]
            for start in {
                0,
                *(end for _, _, end in bookings if end + duration <= 1440),
            }:
                assert any(
                    overlaps((day, start, start + duration), b) for b in bookings
                )


def allocate_class_places(rows: list[tuple], run_sql: SqlRunner) -> None:
    intervals = group_by_key(
        (activity, interval) for _, activity, _, interval in valid_slots(run_sql)
    )
    capacity = dict(
        run_sql(
            "SELECT activity_id, min(capacity) FROM valid_slots NATURAL JOIN room_sites GROUP BY 1"
        )
    )
    schedules = defaultdict(set)
    n_eligible = Counter()
    expected = []
    for member, activity, _ in run_sql(
        "FROM pairs ORDER BY first_enrolled_at NULLS LAST, 1, 2"
    ):
        if any(
            overlaps(a, b) for a, b in product(intervals[activity], schedules[member])
        ):
            expected.append((member, activity, "clash", None))
            continue
        n_eligible[activity] += 1
        if n_eligible[activity] > capacity.get(activity, np.inf):
            expected.append(
                (member, activity, "waiting", n_eligible[activity] - capacity[activity])
            )
        else:
            expected.append((member, activity, "admitted", None))
            schedules[member] |= intervals[activity]
    assert rows == sorted(expected)


def activity_centrality(rows: list[tuple], run_sql: SqlRunner) -> None:
    edges = run_sql(
        """SELECT a.activity_id, b.activity_id, count(*) FROM pairs a JOIN pairs b USING (member_id)
           WHERE a.activity_id <> b.activity_id GROUP BY ALL"""
    )
    index = {
        activity: i for i, activity in enumerate(sorted({edge[0] for edge in edges}))
    }
    weights = np.zeros((len(index), len(index)))
    for a, b, weight in edges:
        weights[index[a], index[b]] = weight
    weighted_degrees = weights.sum(axis=0)
    coefficients = np.eye(len(index)) - 0.85 * weights / weighted_degrees
    scores = np.linalg.solve(coefficients, np.full(len(index), 0.15))
    assert [row[:3] for row in rows] == list(
        zip(index, (weights > 0).sum(axis=0), weighted_degrees)
    )
    assert [row[3] for row in rows] == pytest.approx(scores.tolist(), rel=1e-7)


def activity_communities(rows: list[tuple], run_sql: SqlRunner) -> None:
    assert [row[:3] for row in rows] == run_sql(
        """SELECT activity_id, activity_name, count(member_id)
           FROM activities LEFT JOIN pairs USING (activity_id) GROUP BY ALL ORDER BY 1"""
    )
    labels = {row[0]: row[3] for row in rows}
    communities = group_by_key(
        (community, activity) for activity, community in labels.items()
    )
    internal_weight = Counter()
    total_weight = Counter()
    for a, b, weight in query_activity_links(run_sql):
        internal_weight[a] += weight * (labels[a] == labels[b])
        total_weight[a] += weight
    for activity, _, _, community, size, inside_share in rows:
        assert (community, size) == (
            min(communities[community]),
            len(communities[community]),
        )
        assert inside_share == (
            internal_weight[activity] / total_weight[activity]
            if total_weight[activity]
            else None
        )


def query_activity_links(run_sql: SqlRunner) -> list[tuple]:
    return run_sql(
        """WITH known AS (FROM pairs SEMI JOIN activities USING (activity_id))
           SELECT a.activity_id, b.activity_id, count(*) FROM known a JOIN known b USING (member_id)
           WHERE a.activity_id <> b.activity_id GROUP BY ALL"""
    )


def approx_member_reach(rows: list[tuple], run_sql: SqlRunner) -> None:
    exact = run_sql("""SELECT scope_name, scope_id, count(DISTINCT member_id)
           FROM (SELECT DISTINCT 'activity', activity_id, activity_id FROM pairs
                 UNION SELECT 'room', room_id, activity_id FROM timetable
                 UNION SELECT 'professor', professor_id, activity_id FROM teaches
           ) scopes(scope_name, scope_id, activity_id) JOIN pairs USING (activity_id)
           WHERE scope_id IS NOT NULL GROUP BY ALL ORDER BY ALL""")
    assert [row[:2] for row in rows] == [row[:2] for row in exact]
    assert [row[2] for row in rows] == pytest.approx(
        [row[2] for row in exact], rel=0.04, abs=1
    )


def approx_rolling_members(rows: list[tuple], run_sql: SqlRunner) -> None:
    signups = run_sql(
        "SELECT timezone('UTC', enrolled_at)::DATE, member_id FROM dated_signups"
    )
    members_by_day = group_by_key(signups)
    n_days = (
        (max(members_by_day) - min(members_by_day)).days + 1 if members_by_day else 0
    )
    assert [row[0] for row in rows] == [
        min(members_by_day) + timedelta(n) for n in range(n_days)
    ]
    for day, *estimates in rows:
        windows = (
            [members_by_day[day - timedelta(lag)] for lag in range(n)]
            for n in (1, 7, 30)
        )
        assert estimates == pytest.approx(
            [len(set().union(*window)) for window in windows], rel=0.04
        )


def approx_bill_quantiles(rows: list[tuple], run_sql: SqlRunner) -> None:
    bills = dict(
        run_sql(
            "SELECT type_id, list(total_due ORDER BY total_due) FROM bills GROUP BY 1"
        )
    )
    percentiles = (1, 10, 25, 50, 75, 90, 99)
    expected = [
        (t, percentile, len(bills[t]))
        for t in sorted(bills)
        for percentile in percentiles
    ]
    assert [row[:3] for row in rows] == expected
    for type_id, percentile, n, amount in rows:
        ranks = [
            rank for rank, due in enumerate(bills[type_id], start=1) if due == amount
        ]
        assert min(abs(rank - percentile * n / 100) for rank in ranks) <= 0.001 * n + 1


def approx_popular_activities(rows: list[tuple], run_sql: SqlRunner) -> None:
    assert rows == run_sql(
        """SELECT activity_id, count(*) AS n, sum(count(*)) OVER () AS total FROM enrollments
           WHERE activity_id IS NOT NULL GROUP BY 1 QUALIFY n * 200 >= total ORDER BY 1"""
    )


def recommend_activities(rows: list[tuple], run_sql: SqlRunner) -> None:
    history = group_by_key(
        (m, a)
        for m, a, days_ago in query_dated_pairs(run_sql)
        if days_ago not in range(28)
    )
    candidates = set().union(*history.values())
    recs_by_member = defaultdict(list)
    for member, *rec in rows:
        recs_by_member[member].append(rec)
    assert set(recs_by_member) <= set(history)
    for member, enrolled in history.items():
        ranks, activities, scores = (
            [rec[i] for rec in recs_by_member[member]] for i in range(3)
        )
        assert ranks == list(range(1, min(5, len(candidates) - len(enrolled)) + 1))
        assert len((set(activities) & candidates) - enrolled) == len(ranks)
        assert np.isfinite(scores).all() and scores == sorted(scores, reverse=True)


def query_dated_pairs(run_sql: SqlRunner) -> list[tuple]:
    """Return (member_id, activity_id, days_ago) for each enrolled pair.

    `days_ago` is measured from the pair's first sign-up to the latest first sign-up of any pair.
    """
    return run_sql(
        """SELECT member_id, activity_id, max(day) OVER () - day
           FROM (SELECT *, timezone('UTC', first_enrolled_at)::DATE AS day FROM pairs)"""
    )


def signup_forecast(rows: list[tuple], run_sql: SqlRunner) -> None:
    signups = Counter(
        (a, 4 - days_ago // 7)
        for _, a, days_ago in query_dated_pairs(run_sql)
        if days_ago is not None
    )
    activities = sorted({activity for activity, week_no in signups if week_no < 1})
    expected = [
        (a, week_no, signups[a, week_no])
        for a in activities
        for week_no in (1, 2, 3, 4)
    ]
    assert [row[:3] for row in rows] == expected
    assert all(0 <= row[3] < np.inf for row in rows)


def gold_propensity(rows: list[tuple], run_sql: SqlRunner) -> None:
    members = run_sql("SELECT member_id, is_gold FROM typed_members ORDER BY 1")
    assert [row[:2] for row in rows] == members
    assert all(0 <= row[2] <= 1 for row in rows)


def dropout_risk(rows: list[tuple], run_sql: SqlRunner) -> None:
    dropouts = set(
        run_sql(
            "SELECT member_id, activity_id FROM enrollment_changes WHERE kind = 'leave'"
        )
    )
    pairs = run_sql("SELECT member_id, activity_id FROM pairs ORDER BY ALL")
    assert [row[:3] for row in rows] == [(*pair, pair in dropouts) for pair in pairs]
    assert all(0 <= row[3] <= 1 for row in rows)


def member_segments(rows: list[tuple], run_sql: SqlRunner) -> None:
    features = run_sql(
        "SELECT member_id, base_fee, n_activities, extras_due FROM bills ORDER BY 1"
    )
    assert [row[:4] for row in rows] == features
    assert all(
        len(segments) == 1
        for segments in group_by_key((r[1:4], r[4]) for r in rows).values()
    )
    if not rows:
        return
    points = np.array([row[1:4] for row in rows], dtype=float)
    points = (points - points.mean(axis=0)) / np.maximum(points.std(axis=0), 1e-9)
    segment_ids, labels = np.unique([row[4] for row in rows], return_inverse=True)
    centroids = np.array(
        [points[labels == i].mean(axis=0) for i in range(len(segment_ids))]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert set(segment_ids) <= set(range(6))
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert assigned_distances.sum() <= (points**2).sum() / 2


def _assert_maximal(rows: list[tuple], candidates: dict, intervals: dict) -> None:
    """Assert that no resource is double-booked and no unassigned request has a free candidate."""

    def conflicts(a, b) -> bool:
        return any(overlaps(x, y) for x in intervals[a] for y in intervals[b])

    assert [row[:2] for row in rows] == sorted(
        (r, len(resources)) for r, resources in candidates.items()
    )
    assigned = group_by_key((resource, request) for request, _, resource in rows)
    for request, _, resource in rows:
        if resource is None:
            assert all(
                any(conflicts(request, r) for r in assigned[c])
                for c in candidates[request]
            )
        else:
            assert resource in candidates[request]
            assert not any(
                conflicts(request, other) for other in assigned[resource] - {request}
            )
