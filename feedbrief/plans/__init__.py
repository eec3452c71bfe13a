"""Core DataFrame-to-DataFrame transformations. These functions do not write results."""
