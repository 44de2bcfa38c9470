"""Log analyses implemented as DataFrame transformations."""
