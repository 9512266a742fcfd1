"""The audit and related analyses, implemented as DataFrame transformations."""
