"""End-to-end jobs that read inputs, run operators and models, and write outputs."""
