"""Operators that turn raw documents, pages and embeddings into training data.

The rest of starmart does not depend on this package. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- scoring operators return every input row and overwrite columns named like their outputs;
- operators that return a new table ignore all but the specified input columns;
- empty input produces empty output.
"""
