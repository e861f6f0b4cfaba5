"""DataFrame transformations: business logic and the reusable primitives it is built on."""
