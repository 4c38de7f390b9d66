"""Jobs: read the tables under a base path and run one operator or pipeline.

Each job is a function ``(spark, base_path, **parameters) -> DataFrame``.
Parameters default to the reporting period of the current data set (see
``period``); pass others to report on another period.
"""
