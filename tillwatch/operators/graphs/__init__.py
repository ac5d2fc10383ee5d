"""Graph algorithms on a DataFrame of edges from ``src`` to ``dst``.

They use only aggregations and joins, never adjacency lists, so a hub of any degree is distributed
across tasks. Iterative algorithms checkpoint each step to shared storage and delete the previous one.
"""
