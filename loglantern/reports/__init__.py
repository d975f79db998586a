"""Traffic, error, latency and audience reports over request logs."""
