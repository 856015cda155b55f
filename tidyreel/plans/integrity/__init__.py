"""Constraint audits and constraint-preserving changes to stored tables."""
