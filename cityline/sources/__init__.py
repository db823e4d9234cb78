"""Readers for the project tables and delivered CSV files."""
