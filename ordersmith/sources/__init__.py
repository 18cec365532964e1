"""Reading the raw extract and the run-scoped warehouse."""
