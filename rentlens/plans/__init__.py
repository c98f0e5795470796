"""DataFrame transformations that compute scores and build topic records."""
