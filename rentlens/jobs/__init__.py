"""Restartable batch jobs that read sources and write to tables or topics."""
