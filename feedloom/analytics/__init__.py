"""Read-only reports on fetches, stories, labels and categories."""
