"""Spark jobs that turn pay-per-bid auction logs into final-bid predictions and reports."""
