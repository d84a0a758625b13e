"""Exploratory profiling of the raw train log, including duplicates, unparseable dates and out-of-range years."""
