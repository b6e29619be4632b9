"""Run-time analysis of the report jobs."""
