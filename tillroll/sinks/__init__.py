"""Writers: keyed tables with a commit log, ordered multi-batch loads, exports, catalog tables."""
