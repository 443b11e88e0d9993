"""Road-safety reporting on Spark.

From a warehouse of crashes, the people in them, licensed-driver counts,
impaired-driving arrests and yearly unit costs, the package computes yearly
measures for every parish and for the whole state, fills missing years, adds
the change between the last two years and lays the results out as report
sections, all as DataFrame plans.
"""

DEFAULT_YEARS = (2019, 2023)
"""Inclusive first and last year of the standard five-year report."""

FIRST_PAGE = 58
"""Page number of the statewide page in the combined report."""
