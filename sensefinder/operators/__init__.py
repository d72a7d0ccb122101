"""DataFrame-to-DataFrame building blocks for indexing, searching and analysing a dictionary."""
