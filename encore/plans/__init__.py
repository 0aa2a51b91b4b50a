"""Plans: the star-schema builders, the session refresh, profiling checks and
dashboards.  Every plan is a function from DataFrames to a DataFrame, used
alike by batch jobs and inside streaming micro-batches."""
