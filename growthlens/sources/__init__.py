"""Readers and writers of the event, assignment and upload tables."""
