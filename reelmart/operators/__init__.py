"""DataFrame transformations that implement the matching, merging and validation rules."""
