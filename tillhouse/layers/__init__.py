"""Medallion pipeline that processes all source data through bronze, silver and gold tables."""
