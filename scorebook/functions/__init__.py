"""Column-level helpers: each takes and returns ``Column`` expressions.

Everything here is a composition of built-in Spark SQL functions, so it runs
inside whole-stage code generation with no Python in the task.
"""
