"""Incident data jobs, organized into one package per subject area.

In each package, ``queries.py`` defines the named queries, which take ``(spark, data_dir)`` and return a DataFrame. The
other modules transform any DataFrame from the appropriate layer, and ``sql/`` contains the equivalent plain SQL.
"""
