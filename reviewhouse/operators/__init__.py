"""DataFrame operators of each warehouse layer and of the jobs built on it."""
