"""DataFrame-to-DataFrame operators of the task model."""
