"""Reusable DataFrame operators: flattening, entry selection and history steps."""
