"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Unless documented otherwise, each operator reads only the
specified columns, treats null text as empty, returns one row per input row (so duplicates are preserved and
empty input produces empty output), and passes the id column through regardless of its type.
"""
