"""Batch jobs that write data: warehouse maintenance, report generation and model persistence."""
