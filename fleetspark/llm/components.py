"""Connected components, as the corpus operators use them."""

from fleetspark.operators.components import connected_components

__all__ = ["connected_components"]
