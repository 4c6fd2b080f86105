"""Tests for `plotveil.models`."""
