"""End-to-end jobs and the catalog of named queries over a tables folder."""
