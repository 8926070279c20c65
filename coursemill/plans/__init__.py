"""Skew-resistant query patterns for data where one key holds a large share of the rows.

Iterative algorithms checkpoint each pass to shared storage, which truncates lineage and limits
recomputation after executor loss to one pass. They run until convergence, with no iteration limit.
"""
