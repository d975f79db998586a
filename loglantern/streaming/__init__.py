"""Streaming versions of the jobs. Requests may arrive out of order, and late data is never dropped."""
