"""Readers and writers. Writers never delete or overwrite files; replacing data creates a new version."""
