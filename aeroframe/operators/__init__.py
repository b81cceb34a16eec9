"""DataFrame-to-DataFrame building blocks of the air-quality jobs."""
