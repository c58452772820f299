"""Batch plans: staged models, the trip fact, marts, profiling and publishing."""
