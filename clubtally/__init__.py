"""Membership, timetable and billing jobs for a chain of gyms, on Apache Spark."""

from clubtally.session import build_session
from clubtally.sources.journal import Journal
from clubtally.sources.tables import GymTables

__all__ = ["GymTables", "Journal", "build_session"]
