"""Tests for `plotveil`."""
