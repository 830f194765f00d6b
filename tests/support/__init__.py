"""Shared test data builders and assertions."""
