"""Column expressions shared by batch jobs and streams.

Each function maps Columns to a Column using built-in Spark SQL functions
only, so the work stays inside whole-stage code generation.
"""
