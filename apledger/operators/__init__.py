"""Lazy DataFrame transforms: conforming, enrichment, reconciliation and reports."""
