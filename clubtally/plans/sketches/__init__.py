"""Approximate aggregations from bounded-size sketches, avoiding the shuffle cost of exact ones."""
