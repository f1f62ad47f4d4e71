"""DataFrame transformations for each domain. Storage and file I/O are handled by ``jobs``."""
