"""Behaviour-based attack detection and incident scoping."""
