"""Readers for the marketplace tables, landed CSV exports and versioned table folders."""
