"""Cluster utilities for file system access, shared scratch space and concurrent jobs."""
