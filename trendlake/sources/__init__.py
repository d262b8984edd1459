"""Storage access layer: input tables, staged files, stored tables and the SQL catalog."""
