"""Readers for the delivered tables, raw feed lines and exported reports."""
