"""Jobs that read the archive of exported dashboard files."""
