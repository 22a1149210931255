"""DataFrame transformations used by the loaders and the fraud report."""
