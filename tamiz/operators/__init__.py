"""DataFrame transformations for cleaning, labels, splits, resampling, vocabularies and metrics."""
