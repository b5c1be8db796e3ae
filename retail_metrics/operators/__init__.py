"""DataFrame-to-DataFrame building blocks of the store's jobs."""
