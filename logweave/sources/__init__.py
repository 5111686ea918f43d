"""Readers and writers at the edges of the jobs: tables, store, archive, exports."""
