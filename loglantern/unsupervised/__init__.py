"""Unsupervised log analysis: client clustering and request anomaly detection."""
