"""End-to-end jobs that read sources, write tables and record their runs in the audit trail."""
