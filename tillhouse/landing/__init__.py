"""Profiling, validation, loading, compaction and export of CSV deliveries."""
