"""stowage: incremental warehouse loading and analytics on Spark DataFrames.

Monthly trip files land in a raw layer partitioned by load month, are conformed,
checked and cleaned, and feed an insert-only star schema with stable surrogate
keys.  Reports and data-quality checks read the layers back.  Every step is a
DataFrame transformation or a Spark write; jobs compose them.
"""

__version__ = "0.1.0"
