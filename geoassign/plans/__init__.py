"""Composed jobs: the nearest-airport assignment and the reports built on it."""
