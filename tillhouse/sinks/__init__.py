"""Output writers. A rerun overwrites its previous output, but never its own input or unrelated files."""
