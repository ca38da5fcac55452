"""Readers and writers: the notes change log, CSV uploads and CSV exports."""
