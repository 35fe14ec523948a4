"""Timetable planning: staff assignment, room allocation and rescheduling."""
