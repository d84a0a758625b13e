"""Transformations from raw logs to the star schema: staging, events, dimensions, distance imputation and facts."""
