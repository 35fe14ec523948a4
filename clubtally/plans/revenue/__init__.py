"""Reports on a billing run: revenue breakdowns and bills flagged for review."""
