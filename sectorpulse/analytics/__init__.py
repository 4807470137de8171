"""DataFrame transformations for industry, product and customer analytics."""
