"""Ready-made queries. Each takes a session and the folder of source tables, and returns a DataFrame.

A query that also writes tables writes them to a new scratch schema in the session's shared folder. To
choose where they go, call the job of ``finloom.jobs`` or ``finloom.streaming`` that the query names.
"""
