"""Batch jobs that read input, write output and are safe to rerun after an interruption."""
