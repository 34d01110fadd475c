"""DataFrame transformations used to build plans and jobs."""
