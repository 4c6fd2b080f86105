"""Tests for `plotveil.functions`."""
