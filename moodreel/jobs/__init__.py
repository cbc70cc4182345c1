"""Batch jobs that compose operators and write stage tables, quarantine tables and reports to a working directory."""
