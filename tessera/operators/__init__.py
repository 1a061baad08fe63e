"""Generic DataFrame operators composed by the jobs in ``tessera.plans``."""
