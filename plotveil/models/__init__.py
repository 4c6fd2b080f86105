"""Baseline spoiler detectors for checking whether a dataset is learnable.

Training is a single aggregation, and the resulting table of word counts is the model. It can be
stored like any other table and updated incrementally by appending the counts of new examples.
"""
