"""Structured Streaming jobs that keep tables up to date as files, reports, tickets and corrections arrive.

Results are independent of micro-batch boundaries and restarts. For that reason no job uses a watermark: a single
report with a mistyped future date would advance it and cause Spark to drop valid rows. Jobs with a lateness
threshold evaluate it per row, using that row's ``day`` and ``received_at``.
"""
