"""Structured Streaming versions of the cleaning, the daily roll-up and late-line checks."""
