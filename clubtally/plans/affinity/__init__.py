"""Affinity analysis: activity co-enrollment and members with activities in common."""
