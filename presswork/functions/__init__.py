"""Reporting periods, shared column expressions and ``DataFrame.transform`` steps."""
