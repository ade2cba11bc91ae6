"""The jobs: ingest, population, samples, follow-up, missingness and profiling plans."""
