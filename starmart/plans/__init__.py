"""Models for both star schemas, defined as DataFrame transformations. Jobs write the results."""
