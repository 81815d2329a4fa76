"""Readers for till exports, the category sheet and grading logs."""
