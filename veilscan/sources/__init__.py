"""Where scans read from and where results go."""
