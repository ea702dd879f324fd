"""The clinical model: staging, histories, star schema, scoring, checks and reports."""
