"""Jobs: one function per published query, taking ``(spark, root)``.

``root`` is the folder holding the raw feeds as ``<feed>.parquet``.
"""
