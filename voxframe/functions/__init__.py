"""Column-level helpers shared by the jobs: time, ordering, schemas, audio."""
