"""Audits, profiling and reconciliation for the bronze, silver and gold layers."""
