"""A Spark warehouse for hotel search and booking logs: raw files to staging, star schema, sessions and marts."""

__version__ = "0.1.0"
