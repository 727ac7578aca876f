"""Readers for the release tables and release CSV files."""
