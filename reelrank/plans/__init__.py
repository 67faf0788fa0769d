"""Batch jobs: each reads its inputs, chains operators and writes its outputs."""
