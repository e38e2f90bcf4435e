"""Lightweight data quality checks over the full ledger history, using fixed-size summaries."""
