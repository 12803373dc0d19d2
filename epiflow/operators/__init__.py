"""Operators: grouped totals, windows, lookups, rates, checks and reconciliation."""
