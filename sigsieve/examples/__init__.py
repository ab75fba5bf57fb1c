"""Examples of user-defined modules."""
