"""Read-only reports on the two star schemas, implemented as DataFrame transformations."""
