"""Logical plans: star, marts, reports, quality checks, analytics, merges, jobs."""
