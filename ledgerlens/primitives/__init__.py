"""Skew-tolerant joins, running totals and quantiles used by the rest of the package."""
