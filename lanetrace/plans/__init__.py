"""Restartable batch jobs that chain operators and persist their results."""
