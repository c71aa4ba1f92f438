"""The migration plan: translated types, defaults, keys, partitions and flags.

A plan is a set of DataFrames derived from the normalized catalog.  Edits
return new DataFrames instead of changing rows in place.
"""
