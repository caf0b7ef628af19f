"""DataFrame transformations that implement the steps of the calculation."""
