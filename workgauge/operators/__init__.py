"""DataFrame transformations that implement the business logic."""
