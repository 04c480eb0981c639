"""Batch jobs and analyses, with one package per subject area."""
