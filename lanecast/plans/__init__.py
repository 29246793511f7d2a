"""Runnable plans: each job reads its tables from a folder and composes the operators."""
