"""Retail domain model: allowed values, message schemas, validation rules and event views."""
