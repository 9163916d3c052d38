"""DataFrame -> DataFrame operators: ingest, fact build, reports and audits."""
