"""DataFrame-to-DataFrame transformations, usable with `DataFrame.transform`."""
