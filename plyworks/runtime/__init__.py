"""What every job needs from its cluster: a session, file listings and shared scratch space."""
