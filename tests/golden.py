"""Golden dataset of valid gym records, small enough to calculate the bills by hand."""

from decimal import Decimal

SIGNUP_TIME = "2025-03-01 10:00"

ROWS = {
    "member_types": [
        (0, "standard", "30.00", False),
        (1, "student", "22.50", False),
        (2, "gold", "45.00", True),
    ],
    "members": [(1, "M1", 2), (2, "M2", 0), (3, "M3", 2), (4, "M4", 1), (5, "M1", 2)],
    "activities": [
        (10, "Yoga", "10.05", "0.10"),
        (11, "Spinning", "20.10", "0.25"),
        (12, "Stretching", "0.00", "0.50"),
        (13, "Swimming", "15.00", "1.00"),
        (14, "Boxing", "12.00", "0.00"),
        (15, "Pilates", "18.00", "0.20"),
    ],
    "rooms": [(1, "Studio"), (2, "Pool"), (3, "Hall")],
    "timetable": [
        (100, 10, 1, 1, 540, 600),
        (101, 10, 1, 3, 540, 600),
        (102, 11, 1, 1, 600, 660),
        (103, 13, 2, 6, 1080, 1140),
        (104, 14, 1, 5, 1380, 1440),
    ],
    "professors": [(1, "P1"), (2, "P2"), (3, "P3")],
    "teaches": [(1, 10), (1, 11), (2, 10), (2, 13), (2, 13)],
    "enrollments": [
        (*pair, SIGNUP_TIME, SIGNUP_TIME)
        for pair in [
            (1, 10),
            (1, 11),
            (2, 10),
            (2, 10),
            (2, 13),
            (4, 12),
            (5, 13),
            (5, 14),
        ]
    ],
}


def parse_amounts(text: str) -> tuple[Decimal, ...]:
    return tuple(Decimal(amount) for amount in text.split())


# Member 1's discounts both land on half a cent. Rounding their sum would give a total of 69.12,
# while rounding half to even or rounding the prices would give 69.13.
EXPECTED_BILLS = [
    (1, "M1", "gold", *parse_amounts("45.00 2 30.15 6.04 24.11 69.11")),
    (2, "M2", "standard", *parse_amounts("30.00 2 25.05 0.00 25.05 55.05")),
    (3, "M3", "gold", *parse_amounts("45.00 0 0.00 0.00 0.00 45.00")),
    (4, "M4", "student", *parse_amounts("22.50 1 0.00 0.00 0.00 22.50")),
    (5, "M1", "gold", *parse_amounts("45.00 2 27.00 15.00 12.00 57.00")),
]


def with_extra_rows(**extra_rows: list[tuple]) -> dict[str, list[tuple]]:
    """Return the golden dataset with extra rows appended to the given tables."""
    return {
        table: ROWS.get(table, []) + extra_rows.get(table, [])
        for table in ROWS | extra_rows
    }
