"""Storage layout: file size audits and fact table rewrites for faster reads."""
