"""Marts and reports: transformations from model tables to result tables."""
