"""Composite jobs: fact loads, report runs and incremental maintenance of the fact tables."""
