"""Pipeline stages, reports and data-quality jobs as DataFrame transforms."""
