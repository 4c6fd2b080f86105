"""Tests for the reports."""
