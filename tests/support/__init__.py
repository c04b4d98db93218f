"""Test helpers: table builders, comparisons and brute-force implementations of the jobs."""
