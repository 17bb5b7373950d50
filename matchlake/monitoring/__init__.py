"""Monitoring reports for the collector: request rates, retries and run logs."""
