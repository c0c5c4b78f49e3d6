"""Input readers, output tables and staging directories."""
