"""DataFrame transformations that can be chained with ``DataFrame.transform``. None depend on the current time."""
