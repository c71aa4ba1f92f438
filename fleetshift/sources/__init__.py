"""Readers for catalog snapshots and exported user rows."""
