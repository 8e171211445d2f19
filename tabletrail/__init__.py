"""tabletrail: batch analytics jobs on Spark DataFrames.

Raw text, CSV and Parquet inputs go through column-expression parsers, relational
operators and Spark ML estimators to reports and evaluated models. Every operator
takes and returns DataFrames so that Catalyst plans the whole job.
"""

__version__ = "0.1.1"
