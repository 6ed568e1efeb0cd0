"""DataFrame transformations that work for any :class:`~monthfold.spec.FactSpec`."""
