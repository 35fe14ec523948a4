"""Jobs and reports for members and their enrollments."""
