"""Reusable DataFrame transformations.

A series is a set of rows with the same key values and a wall-clock timestamp in ``ts``. Operators
process all series in a DataFrame at once and never shuffle all readings of a series into a single task.
"""
