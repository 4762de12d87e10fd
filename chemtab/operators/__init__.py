"""DataFrame operators: each takes input DataFrames and returns a DataFrame.

No operator opens a session or reads a path.  Two kinds trigger a small job
while building their plan: bounded size checks before a broadcast
(:func:`chemtab.operators.joins.broadcast_if_small`, which counts at most one
row past the bound) and the listing of a bounded set of condition keys that
lays out the wide matrix (:func:`chemtab.operators.observations.condition_keys`).
"""
