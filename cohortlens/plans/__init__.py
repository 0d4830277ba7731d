"""Composed plans: the lazily defined cohort build, named queries and jobs."""
