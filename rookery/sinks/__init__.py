"""Output writers. Each task writes its own files, and a write fails if the output folder already exists."""
