"""Readers and writers of the session and export tables."""
