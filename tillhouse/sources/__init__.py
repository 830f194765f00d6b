"""Data source readers. Paths may be local, on a mounted volume or in any Hadoop-compatible object store."""
