"""Readers and writers for dumps, exports, allowlists, mirror listings and snapshots."""
