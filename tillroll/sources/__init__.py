"""Readers: file listings, JSON lines, CSV by header, one reader per extension, stored tables."""
