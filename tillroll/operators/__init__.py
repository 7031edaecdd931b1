"""DataFrame operators: cleaning, transforms, baskets, dimension lookups, ordered merges, profiles."""
