"""Runnable jobs over stored tables and folders."""
