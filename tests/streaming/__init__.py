"""Tests for `plotveil.streaming`."""
