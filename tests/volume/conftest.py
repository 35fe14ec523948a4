import random

import pytest

from clubtally import GymTables
from tests import golden


@pytest.fixture
def busy_gym(gym) -> GymTables:
    """Return tables with 500 members, each enrolled in 8 of 12 activities."""
    rng = random.Random(2)
    return gym(
        member_types=golden.ROWS["member_types"],
        members=[(member, f"M{member}", member % 3) for member in range(500)],
        activities=[
            (activity, f"A{activity}", "5.00", "0.2000") for activity in range(12)
        ],
        enrollments=[
            (member, activity, None, golden.SIGNUP_TIME)
            for member in range(500)
            for activity in rng.sample(range(12), 8)
        ],
    )
