"""Column expressions: text tokenizing and validation, dates, scalar math.

Everything here returns a ``Column`` built from Spark built-ins, so it stays inside
whole-stage code generation and is pushed into scans where possible.
"""
