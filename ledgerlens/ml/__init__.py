"""Feature preparation, class balancing, tree ensembles and related experiments."""
