"""Batch jobs that read logs and tables, apply the operators and write the results."""
