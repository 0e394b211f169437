"""Output tables and external stores maintained by the jobs."""
