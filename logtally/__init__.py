"""Analytics for web-request logs on Apache Spark.

``functions`` provides column expressions, ``operators`` and ``models`` provide DataFrame
transformations, ``sources`` handles I/O, ``plans`` composes them into batch jobs, and
``streaming`` updates tables incrementally as logs arrive.
"""

__version__ = "0.1.0"
