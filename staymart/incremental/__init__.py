"""Incremental table updates for late-arriving data. Every step is idempotent and resumable."""
