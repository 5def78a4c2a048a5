"""Batch jobs: land, lay out, aggregate and publish incident tables."""
