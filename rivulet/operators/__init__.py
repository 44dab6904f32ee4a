"""Relational and event-time operators that the jobs compose."""
