"""Test suite for loglantern."""
