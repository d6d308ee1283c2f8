"""Batch jobs that keep their results in a folder or under a name in the session."""
