"""The analytics jobs, one module per subject.  Each public job takes the
session and the folder holding the raw tables and returns a DataFrame."""
