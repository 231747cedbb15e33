"""Graph operators that take and return DataFrames.

An *edge table* has non-null ``src`` and ``dst`` columns of the same type; ``edges.as_edges`` builds one from any
DataFrame. Per-vertex results are keyed by ``id``. All operators accept duplicate edges and self-loops, and each
documents how it counts them.
"""
