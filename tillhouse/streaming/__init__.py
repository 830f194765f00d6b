"""Streaming jobs that incrementally update tables as orders, corrections and files arrive."""
