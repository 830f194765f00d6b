"""Data quality: profiling, validation, and audits for issues that cleaning and joins would mask."""
