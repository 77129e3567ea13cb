"""DataFrame operators: reshaping, data quality, de-duplication, sequences,
time-window pairs, graph components and record versioning."""
