"""Column expressions: tenant-scoped keys, row keys, id dictionaries and activity times."""
