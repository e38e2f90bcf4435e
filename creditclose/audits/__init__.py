"""Audits that show where the report drops loans, double-counts them or uses incorrect values."""
