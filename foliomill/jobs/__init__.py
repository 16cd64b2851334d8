"""End-to-end batch jobs that write output tables."""
