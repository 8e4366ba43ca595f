"""Standalone queries for each step of the yearly pipeline, used to debug unexpected totals.

The steps contain no business logic of their own. They call the same functions as the pipeline stages.
"""
