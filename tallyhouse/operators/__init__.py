"""DataFrame building blocks: stored-table rewrites, row changes, keys, constraints, dimensions, layout, profiles, history."""
