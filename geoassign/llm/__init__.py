"""Operators for preparing training corpora for language models."""
