"""Warehouse batch jobs. Each validates its inputs, fully overwrites its tables and writes a JSON manifest."""
