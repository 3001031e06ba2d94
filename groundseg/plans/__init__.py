"""Jobs: each function takes a session and the folder of input tables and returns a DataFrame.

The jobs read only the tables they need, compose operators, and leave physical
planning (pushdown, pruning, join strategy, partial aggregation) to Catalyst.
"""
