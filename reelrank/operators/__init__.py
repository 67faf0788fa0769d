"""DataFrame-to-DataFrame transformations; none of them takes a file path."""
