"""Dashboard file exports and filtered views."""
