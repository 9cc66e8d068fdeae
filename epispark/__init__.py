"""Case-surveillance analytics on Apache Spark.

``functions`` builds column expressions, ``operators`` and ``models`` provide DataFrame transformations,
``sources`` handles reads and writes, ``streaming`` updates results incrementally as feeds arrive, and ``plans``
composes these into jobs that run on a directory of tables.
"""

__version__ = "0.1.0"
