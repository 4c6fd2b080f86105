"""Spark jobs that turn forum dumps into labelled spoiler datasets and activity reports."""
