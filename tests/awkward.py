"""A small synthetic gym dataset with frequent nulls, duplicates, ties and boundary values.

Every table is skewed, with one hot key accounting for about a third of the rows.
"""

import random
from datetime import timedelta

from tests.support import parse_utc

MEMBER_TYPES = [
    (1, "regular", "30.00", False),
    (2, "gold", "45.00", True),
    (3, "golden oldies", "41.50", False),
    (4, "patron", "45.00", True),
    (5, "staff", "0.00", False),
    (6, "retired offer", "12.00", False),
]
NAMES = [
    None,
    "",
    " ",
    "Guest",
    "guest ",
    "Ana  Díaz",
    "ANA\xa0DI\N{COMBINING ACUTE ACCENT}AZ",
]
NAMES += ["Ana Diaz", 'O"Neil, \\n', "two\nlines\t", "ヨセ", "null"]
FEES = ["0.00", "0.01", "10.05", "20.10", "15.00", "33.33", "999.99"] * 3 + [
    None,
    "-1.00",
]
DISCOUNTS = ["0", "1", "0.1", "0.25", "0.3333", "0.5"] * 4 + [None, "1.0001", "-0.1"]
STARTS = [0, 540, 540, 555, 570, 599, 600, 660, 900, 1380, 1439] * 3 + [-1, 1440]
DELAYS = [timedelta(0), timedelta(seconds=-5), timedelta(hours=24), timedelta(days=40)]
DELAYS += [timedelta(hours=24, microseconds=1), timedelta(minutes=3)]
STEPS = [timedelta(0), timedelta(minutes=30), timedelta(minutes=60, microseconds=1)]
STEPS += [
    timedelta(microseconds=-1),
    timedelta(hours=24),
    timedelta(hours=24, microseconds=1),
]

# Synthetic CSV lines, most of them intentionally malformed.
SIGNUP_LINES = [
    None,
    "",
    " ",
    "member_id,activity_id,enrolled_at,note",
    '"member_id",activity_id,enrolled_at,note',
    "1,2,2026-01-05 10:00:00,",
    '1,2,2026-01-05 10:00:00,""',
    '1,2,2026-01-05 10:00:00,""""',
    '" 007 ", 2 ," 2024-02-29 23:59:59 "," a, ""b"" \\"',
    "1,2,2026-01-05 10:00:00,ends in a line break\n",
    "1,2,1582-10-10 00:00:00,NULL",
    "999999999999999999,0,2026-09-27 02:50:00, ",
    "1000000000000000000,2,2026-01-05 10:00:00,",
    "-1,2,2026-01-05 10:00:00,",
    "1\n,2,2026-01-05 10:00:00,",
    "\t1,2,2026-01-05 10:00:00,",
    "١,2,2026-01-05 10:00:00,",
    "1,2,2026-02-29 10:00:00,",
    "1,2,2026-1-5 10:00:00,",
    "1,2,2026-01-05 24:00:00,",
    "1,2,2026-01-05 10:00:60,",
    "1,2,2026-01-05T10:00:00,",
    "1,2,0000-01-05 10:00:00,",
    ",,,",
    "1,2,2026-01-05 10:00:00",
    "1,2,2026-01-05 10:00:00,a,b",
    "1;2;2026-01-05 10:00:00;",
    '1,2,2026-01-05 10:00:00,"open',
    '1,2,2026-01-05 10:00:00,5" tall',
    '1,2,2026-01-05 10:00:00, "padded"',
    '1,2,2026-01-05 10:00:00,"a"b"',
    '1,2,2026-01-05 10:00:00,"' + 'long ""note"", ' * 20_000 + '"',
]


def generate_edge_case_rows(seed: int, n_members: int = 120) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    member_ids = [0, -3, *range(5_000_000_000, 5_000_000_000 + n_members)]
    activity_ids = list(range(24))
    room_ids = list(range(6))
    professor_ids = list(range(30))

    def sample_id(ids: list[int], nullable: bool = True) -> int | None:
        invalid_ids = [None, 777] if nullable else [777]
        return rng.choice(rng.choices([ids[:1], ids, invalid_ids], [33, 61, 6])[0])

    def sample_timestamp(*days: str):
        return parse_utc(rng.choice(days)) + rng.choice(STEPS) + rng.choice(STEPS)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_change_log(n_rows: int, make_values) -> list[tuple]:
        days = ("2026-01-01", "2026-01-20", "2026-02-01", "2026-04-01")
        timestamps = (sample_timestamp(*days) for _ in range(n_rows))
        return add_duplicates(
            [
                (change_id, *make_values(), ts, ts + rng.choice(DELAYS))
                for change_id, ts in enumerate(timestamps)
            ]
        )

    def make_member_fields() -> tuple:
        return rng.choice(NAMES), rng.choice(
            [1, 1, 1, 2, 2, 3, 3, 4, 5] * 2 + [None, 99]
        )

    def make_signup(member_id: int | None, activity_id: int | None) -> tuple:
        ts = sample_timestamp(
            "2025-08-01", "2025-09-28 13:30", "2025-11-20", "2025-12-02", "2025-12-29"
        )
        enrolled_at = ts if rng.random() < 0.93 else None
        return member_id, activity_id, enrolled_at, ts + rng.choice(DELAYS)

    def make_slot(slot_id: int) -> tuple:
        start = rng.choice(STARTS)
        end = start + rng.choice([1, 30, 60, 60, 60, 61, 240] * 4 + [0, -30, 1440])
        day = rng.choice([1, 1, 2, 3, 7] * 6 + [0, 8])
        times = (None if rng.random() < 0.02 else value for value in (day, start, end))
        activity_id = sample_id(activity_ids[:-2])
        return (
            slot_id,
            activity_id,
            rng.choice([sample_id(room_ids[:-1])] * 6 + [None]),
            *times,
        )

    frequent_members = member_ids[5:45]
    popular_activities = activity_ids[:7]
    enrollments = [
        make_signup(sample_id(member_ids), sample_id(activity_ids[:-1]))
        for _ in range(500)
    ]
    enrollments += [
        make_signup(m, a)
        for m in frequent_members
        for a in popular_activities
        if rng.random() < 0.8
    ]
    max_fee_member = (9, "Big Spender", 1)
    max_fee_activity = (50, "Private Retreat", "9999999999.99", "0.5")
    enrollments.append(make_signup(max_fee_member[0], max_fee_activity[0]))
    activities = [(a, *map(rng.choice, (NAMES, FEES, DISCOUNTS))) for a in activity_ids]
    members = [
        (member_id, *make_member_fields()) for member_id in member_ids + member_ids[-8:]
    ]
    member_kinds = ["insert", "update", "update", "delete", "note", "DELETE"]
    enrollment_kinds = ["join", "join", "leave", "leave", "Join"]
    return {
        "member_types": MEMBER_TYPES,
        "members": add_duplicates([*members, max_fee_member]),
        "activities": [*activities, max_fee_activity],
        "rooms": [(room_id, rng.choice(NAMES)) for room_id in room_ids],
        "timetable": [make_slot(slot_id) for slot_id in range(110)],
        "professors": [
            (professor_id, rng.choice(NAMES)) for professor_id in professor_ids
        ],
        "teaches": add_duplicates(
            [(sample_id(professor_ids), sample_id(activity_ids)) for _ in range(50)]
        ),
        "enrollments": add_duplicates(enrollments),
        "member_changes": make_change_log(
            150,
            lambda: (
                sample_id(member_ids, False),
                rng.choice(member_kinds),
                *make_member_fields(),
            ),
        ),
        "enrollment_changes": make_change_log(
            300,
            lambda: (
                sample_id(member_ids, False),
                sample_id(activity_ids, False),
                rng.choice(enrollment_kinds),
            ),
        ),
        "price_changes": make_change_log(
            60,
            lambda: (
                sample_id(activity_ids, False),
                rng.choice([None, rng.choice(FEES)]),
                rng.choice([None, rng.choice(DISCOUNTS)]),
            ),
        ),
        "signup_lines": [
            (n, f"desk-{n % 3}.csv", line) for n, line in enumerate(SIGNUP_LINES)
        ],
        "room_sites": [(0, 1, 30), (1, 1, 4), (2, 2, 12), (5, 2, 0)],
    }
