"""Tests for `plotveil.plans`."""
