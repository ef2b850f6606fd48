"""Structured Streaming jobs: arrival validation with running totals, and hourly alerts."""
