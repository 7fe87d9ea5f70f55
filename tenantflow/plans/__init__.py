"""Composed plans: the stored-row plans shared by many jobs and the writing pipelines."""
