"""Tests for the corpus operators and their pipeline."""
