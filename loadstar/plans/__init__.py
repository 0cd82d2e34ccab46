"""Jobs: each takes a session and the folder holding the stored tables.

A job reads its tables, runs one DataFrame plan and returns the result.
Jobs that publish tables write under the shared checkpoint folder and return
what they published, read back. Beside each job that has one sits a DuckDB
SQL statement over the same tables (views named like the tables) stating
what the job must return; the tests compare the two.
"""
