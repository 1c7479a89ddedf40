"""The named jobs of the package.

Each job is a function ``(spark, root, **params) -> DataFrame`` where ``root``
is the folder holding the input tables.  Parameters default to the values of
the weekly production release.
"""
