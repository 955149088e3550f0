"""Relational building blocks shared by the pipeline and the reports."""
