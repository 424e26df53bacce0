"""Whole jobs: the monthly run on typed tables and the run from delivered CSV feeds."""
