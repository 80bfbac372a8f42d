"""General-purpose, skew-resistant DataFrame operators that spread hot keys across tasks."""
