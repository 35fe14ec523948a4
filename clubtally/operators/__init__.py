"""Domain-independent distributed operators that scale to very large groups."""
