"""Structured Streaming jobs. No watermarks are set because rows can arrive months late and must not be dropped."""
