"""Readers for the landed tables, feeds, fetch logs and message buses."""
