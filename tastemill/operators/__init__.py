"""DataFrame transformations: preparation, training, search, evaluation and serving."""
