"""Data quality checks and profiles. They only report issues and never block a load."""
