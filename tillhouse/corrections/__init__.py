"""Upsert corrections and late-arriving orders, and propagate the changes to published metrics."""
