"""Row-level column expressions shared by the operators."""
