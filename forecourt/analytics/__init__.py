"""Retention, service, campaign and sales analyses.

Every function takes the customer dimension as its first argument and returns the same rows for raw
and cleaned fact tables. Facts with a null customer id are excluded from per-customer metrics.
"""
