"""Whole jobs and named queries.

Each module composes operators into the jobs of one domain. Jobs take input and
output locations and return a :class:`JobResult`; the named queries take
``(spark, base)``, where ``base`` is the folder holding the input tables, and return
a DataFrame. Reference SQL beside a query states its result for DuckDB over the
same tables, registered as views under their own names.
"""
