"""Training, scoring and monitoring for the suspicious-request classifier."""
