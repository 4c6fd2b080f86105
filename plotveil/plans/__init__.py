"""Restartable batch jobs that read files, apply the operators and publish their outputs."""
