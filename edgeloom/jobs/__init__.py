"""Jobs that read and write files or stored tables. All paths are passed as arguments."""
