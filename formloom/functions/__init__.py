"""Column functions: JSON access, names, keys, casts and arrays."""
