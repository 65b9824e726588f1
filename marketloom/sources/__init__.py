"""Table readers, writers and stored artefacts."""
