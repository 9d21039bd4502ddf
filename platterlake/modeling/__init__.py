"""Statistical models of drive lifetime and health.

Spark aggregates the reports into sufficient statistics, such as counts per duration or per combination of
factors. NumPy only operates on these aggregates, whose size is bounded by the date range or an explicit check.
"""
