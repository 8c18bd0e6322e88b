"""Scalar and aggregate expressions, built as Spark SQL strings so they can be composed by name."""
