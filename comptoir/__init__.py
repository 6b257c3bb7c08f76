"""Comptoir: Spark data pipelines for a retail chain.

``functions`` builds column expressions, ``operators`` provides generic DataFrame transformations,
``sources`` handles file, database and message bus I/O, and ``domain`` defines schemas and business
rules. ``plans`` and ``streaming`` compose these into batch and streaming jobs.
"""

__version__ = "0.1.0"
