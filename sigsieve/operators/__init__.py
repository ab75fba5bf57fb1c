"""DataFrame transformations. Operators depend on column names, but not on storage paths."""
