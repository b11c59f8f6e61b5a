"""Data quality checks, profiles, audits and scorecards for the raw layer and the star schema."""
