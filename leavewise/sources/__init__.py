"""Table reads, CSV tokenising and typing, sinks and artefact stores."""
