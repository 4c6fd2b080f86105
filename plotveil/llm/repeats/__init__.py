"""Exact substring deduplication with sharded enhanced suffix arrays.

`fragments` splits texts so that equal substrings are routed to the same shard, `candidates` selects
the fragments that may contain a repeat, and `suffix_array` finds maximal repeats. `shards` runs
that search over the fragments for `removal`. `groups` extends each repeat to its full length.
"""
