"""catraca: fare-system ticketing analytics on Spark DataFrames.

The package turns raw electronic-ticketing exports (daily card-tap files and
monthly summary files, already split into text fields) into clean fact tables
and computes demand, finance, regression and operations reports over them.
Every job is a composition of DataFrame operations so that Catalyst can prune,
push down and partially aggregate before any shuffle.
"""

__all__ = ["schema"]
