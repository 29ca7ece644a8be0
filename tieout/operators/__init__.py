"""DataFrame transformations for seeding, searching, reporting and validation."""
