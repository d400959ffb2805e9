"""Restartable, idempotent jobs that write stored tables. Rerunning a job never duplicates rows."""
