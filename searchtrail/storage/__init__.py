"""Storage layer: scratch space, tables with atomic commits and the layered warehouse."""
