"""DataFrame transformations.

Parameter names indicate the input an operator expects. ``raw`` is a source table, including duplicates.
``deduplicated`` has one row per id, with source values unchanged. ``cases``, ``labs`` and ``contacts`` are
cleaned tables, as returned by ``epispark.operators.cleaning.clean``.
"""
