"""Readers: warehouse tables, staged CSV lines, file listings, workbooks, SQL."""
