"""DataFrame-to-DataFrame operators over incident records."""
