"""Extracts the main text of web pages by classifying DOM nodes with gradient-boosted trees.

`hints` and `dom` parse pages into DOM trees, `features` computes node features, `labels` generates
training labels, `boosting` implements the model, and `main_text` defines the Spark jobs.
"""
