"""Declarative data quality tests and audits that diagnose their failures."""
