"""Writers: delimited text exports and their file names."""

__all__ = []
