"""Generic DataFrame transformations, independent of any particular study.

Conventions shared by all operators:

* Non-finite numbers are treated as missing.
* ``by`` names the grouping columns. Rows with a missing group key belong to no group.
* Any group, key or value may be heavily skewed; no operator moves all of its rows into one task.
"""
