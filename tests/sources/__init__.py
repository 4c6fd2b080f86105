"""Tests for `plotveil.sources`."""
