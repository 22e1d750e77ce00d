"""Reusable DataFrame operators: joins, versions, upserts, checks and tags."""
