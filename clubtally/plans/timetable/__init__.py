"""The current weekly timetable: when and where activities run, and who teaches them."""
