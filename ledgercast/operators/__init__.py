"""DataFrame transformations. Some eagerly compute input statistics or materialize an intermediate result."""
