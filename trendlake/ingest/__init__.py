"""Stage API responses as documents and load staged files into the raw layer."""
