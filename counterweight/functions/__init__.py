"""Scalar expression helpers.

Most helpers take and return Spark SQL strings. They are applied to every column of wide tables, where a SQL string
needs a single JVM call but a ``Column`` needs several calls per operator.
"""
