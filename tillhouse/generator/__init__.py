"""Synthetic data generator: a star schema of any size that reproduces key skew and the small files problem."""
