"""Data quality checks on delivered data: files, timeliness, coverage, names, counters, tickets and corrections."""
