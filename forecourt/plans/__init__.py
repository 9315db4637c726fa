"""Restartable batch jobs that read tables, apply the operators and write the results."""
