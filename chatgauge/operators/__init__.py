"""DataFrame transformations. Inputs are passed as arguments; no table is referenced by name."""
