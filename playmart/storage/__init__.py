"""Storage layer: catalog tables, plain files and scratch space."""
