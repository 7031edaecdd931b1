"""Commit-log reports, history and retention of stored tables."""
