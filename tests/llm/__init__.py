"""Tests for the corpus operators. All texts, pages and credentials are synthetic."""
