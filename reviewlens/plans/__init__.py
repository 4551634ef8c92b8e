"""Composed jobs: per-query jobs over a data folder and the full dashboard export."""
