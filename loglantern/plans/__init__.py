"""Helpers for scalable query plans: size checks, shared scratch storage and lineage truncation."""
