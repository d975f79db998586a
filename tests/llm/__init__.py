"""Tests for the corpus operators. All texts, names, addresses, numbers and credentials are synthetic."""
