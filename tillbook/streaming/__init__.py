"""Structured Streaming jobs."""

from tillbook.streaming.monthly_revenue import monthly_revenue, run_monthly_revenue

__all__ = ["monthly_revenue", "run_monthly_revenue"]
