"""Readers for the incident tables, the recorded paged export and live paged APIs."""
