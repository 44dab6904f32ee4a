"""Readers: topic records, text trees, CSV lines and files, relational
tables, wide-column cells and user-defined stream sources."""
