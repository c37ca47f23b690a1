"""Workforce and press-production analytics on Spark.

HR feeds (employees, daily attendance, leave) become clean tables through
batch and streaming merges; reports on presence, punctuality, overtime, night
shifts, machine utilization and idle time are DataFrame functions over them.
"""

__version__ = "0.1.0"
