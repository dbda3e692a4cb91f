"""DataFrame operators: stations, observations, the merge, history views,
quality checks and analytics."""
