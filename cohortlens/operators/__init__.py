"""DataFrame operators of the cohort workload, grouped by stage."""
