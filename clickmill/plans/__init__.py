"""End-to-end jobs that combine operators and models and persist their outputs."""
