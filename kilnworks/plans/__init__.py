"""Batch jobs and reports over a lake folder (see :mod:`kilnworks.sources.lake`)."""
