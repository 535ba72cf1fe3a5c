"""The warehouse data model: cleaning rules, the star schema and table definitions."""
