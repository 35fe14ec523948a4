"""Column expressions for money, calendar time, the weekly timetable and text."""
