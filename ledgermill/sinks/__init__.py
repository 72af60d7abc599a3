"""Output sinks: the versioned table store and the tables, snapshots, dumps and reports written to it."""
