"""DataFrame transformations shared across jobs. None processes an entire group in a single task."""
