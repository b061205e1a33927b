"""Column expressions shared by the operators.

Each helper takes Columns and returns a Column, so that callers keep whole
table jobs inside Spark's generated code.
"""
