"""Column expressions shared by the jobs: liveness, flags, capabilities, keys and text."""
