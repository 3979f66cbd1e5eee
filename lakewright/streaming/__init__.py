"""Incremental processing of incoming files, checkpointed so that it resumes after a restart."""
