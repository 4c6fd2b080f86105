"""Tests for `plotveil.operators`."""
