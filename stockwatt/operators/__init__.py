"""Shared DataFrame operators, each designed to handle skewed keys."""
