"""Readers and writers: stored tables, landed CSV folders, TSV, JSON lines, SQL tables."""
