"""Parse malformed text in fare-reader records into typed values without failing the job."""
