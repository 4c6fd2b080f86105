"""Tests for `plotveil.queries`."""
