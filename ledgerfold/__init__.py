"""Refresh keyed summary tables from large transaction tables with Spark.

``functions`` contains column expressions, ``operators`` contains DataFrame transformations, and
``sources`` contains readers and writers. ``plans`` and ``streaming`` compose them into jobs.
"""

__version__ = "0.1.0"
