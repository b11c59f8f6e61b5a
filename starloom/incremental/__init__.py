"""Incrementally update stored tables from daily feeds, rewriting only the affected partitions.

Every job is atomic and idempotent: an interrupted job leaves the table unchanged, and repeating one is a no-op.
"""
