"""DataFrame transformations that can be called directly or chained with ``df.transform``."""
