"""DataFrame operators reused across the jobs."""
