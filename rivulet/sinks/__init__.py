"""Writers: text files, time-bucketed folders, message topics, a keyed
document store, relational tables and wide-column cells."""
